"""Corpus preparation for language models: scoring, filtering, deduplication,
decontamination, extraction and formatting of text tables."""
