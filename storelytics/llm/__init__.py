"""Corpus preparation for language-model training: deduplication, extraction, filters, tokens, packing."""
