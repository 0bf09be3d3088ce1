"""Batch jobs that write the data lake tables, and the refresh job that runs every stage in order."""
