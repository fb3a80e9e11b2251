"""Spark jobs that load airline operations data from source extracts into a data lake, a warehouse and marts."""

__version__ = "0.1.0"
