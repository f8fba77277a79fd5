"""Preparation of text corpora for training language models: cleaning, deduplication, tokens, shards and search."""
