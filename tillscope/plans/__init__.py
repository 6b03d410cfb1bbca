"""Batch jobs that orchestrate reads and writes on the data lake and the warehouse."""
