"""Prepare text corpora for language-model training: cleaning, deduplication, tokenization, packing and sharding."""
