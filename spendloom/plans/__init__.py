"""Batch jobs that load, build, check and repair the warehouse."""
