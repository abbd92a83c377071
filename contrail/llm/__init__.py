"""Preparing language-model training data: filtering, deduplication, mixing and tokenization of text corpora."""
