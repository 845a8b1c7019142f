"""Batch jobs and reports over the stored tables and the retained topics."""
