"""Structured Streaming versions of the batch loads, and jobs that replay historical data through them."""
