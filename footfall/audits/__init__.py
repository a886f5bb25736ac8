"""Audits for malformed, late, duplicate or missing data at each pipeline stage."""
