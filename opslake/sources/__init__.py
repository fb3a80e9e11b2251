"""Readers for raw tables, landing zone listings, file contents and extract files."""
