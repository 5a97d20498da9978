"""Operators that prepare text corpora: deduplication, filtering, masking, tokenizing and search."""
