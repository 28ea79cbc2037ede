"""Parquet storage for job output on the cluster's shared file system."""
