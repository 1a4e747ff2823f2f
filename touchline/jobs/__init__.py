"""Batch jobs that write exports, backfills, archives and repaired tables."""
