"""Operators for preparing text corpora: deduplication, filtering, anonymising, encoding, sharding."""
