"""Sinks: per-window text folders and day-partitioned tables, all safe to rewrite."""
