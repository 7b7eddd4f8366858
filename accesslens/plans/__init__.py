"""Whole jobs: share ingest and refresh, and the table-level queries."""
