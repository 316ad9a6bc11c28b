"""Corpus preparation for language models: operators over document and page tables."""
