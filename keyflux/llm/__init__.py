"""Operators for preparing text corpora: counting, filtering, deduplicating, sharding and packing documents."""
