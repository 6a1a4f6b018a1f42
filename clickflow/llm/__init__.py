"""Preparation of text corpora for language-model training: filter, deduplicate, score, tokenize, pack."""
