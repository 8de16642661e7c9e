"""Batch jobs that load data into the keyed table and write reports."""
