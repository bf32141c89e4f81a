"""Batch jobs that write data: extract, load, build, refresh, intake, restore and archive."""
