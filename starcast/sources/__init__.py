"""Readers and writers for stored tables, raw deliveries, prediction files and shared storage."""
