"""Batch jobs that write tables: ingest, daily load, metric refresh and maintenance."""
