"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack."""
