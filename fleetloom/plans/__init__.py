"""Batch jobs that archive, publish, load, maintain and export the data."""
