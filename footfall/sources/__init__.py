"""Readers and writers: raw pull files, staged CSV batches, table extracts and the stored tables."""
