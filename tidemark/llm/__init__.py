"""Operators for preparing text corpora: sharding, deduplication, mixing, filtering, tokens."""
