"""Rollups kept current from the report-line feed read as a stream."""
