"""Preparing text corpora for training language models: deduplication, filtering, tokens and packing."""
