"""Preparation of text corpora for language-model training: deduplication, tokenizing, filtering."""
