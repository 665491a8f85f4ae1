"""Preparation of text corpora for language-model training: filtering, de-duplication, privacy, tokens and packing."""
