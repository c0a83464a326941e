"""Operators that prepare text corpora: filtering, deduplication, extraction, packing."""
