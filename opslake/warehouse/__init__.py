"""The star schema: its incremental loader, its dimensions and facts, and the jobs that run and publish it."""
