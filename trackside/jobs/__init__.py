"""Batch jobs that write data: polling, backfill, retention, summaries and SQL serving."""
