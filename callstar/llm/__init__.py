"""Preparing text for language-model training: quality, duplicates, personal data, mixing, packing, search."""
