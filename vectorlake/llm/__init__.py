"""Preparation of text corpora for language-model training: scoring, deduplication, redaction, tokens."""
