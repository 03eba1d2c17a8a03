"""Operators for preparing large text corpora: search, filtering,
deduplication, extraction, tokenization, packing and sharding."""
