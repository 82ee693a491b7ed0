"""Operators for preparing text corpora: cleaning, deduplication, scoring, search and mixing."""
