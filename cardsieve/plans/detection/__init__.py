"""Batch detection: full refresh, daily backfill and incremental runs."""
