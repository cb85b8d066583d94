"""Readers and writers for input tables, the date-partitioned CSV lake, saved pages and stored results."""
