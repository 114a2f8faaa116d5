"""Operators for preparing text corpora: counting, filtering, deduplicating and encoding documents."""
