"""Preparation of language-model training data: tokens, packing, filters, search and formats."""
