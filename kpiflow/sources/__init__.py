"""Declared schemas, raw-table readers, file sinks and catalog helpers."""
