"""Batch jobs, grouped by pipeline stage.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables, and returns a DataFrame. Jobs
that write output also take ``output_root``, which defaults to a new directory on the cluster's shared storage.
"""
