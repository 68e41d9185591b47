"""Operators for preparing text corpora: deduplication, scoring, classification, mixing, tokens."""
