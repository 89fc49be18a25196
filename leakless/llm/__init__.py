"""Corpus preparation for language-model training: filters, near-duplicates, privacy, mixing and tokens."""
