"""Operators that prepare text corpora for training: deduplication, filters, scans, archives and mixing."""
