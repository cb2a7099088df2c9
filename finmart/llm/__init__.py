"""Operators for preparing text corpora: filtering, near-copies, passages, search, sharding, tokens and packing."""
