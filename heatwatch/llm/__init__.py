"""Corpus preparation for language-model training: filters, de-duplication, tokens and extraction."""
