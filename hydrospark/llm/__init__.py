"""Preparation of text corpora for language-model training: labels, filters, deduplication and mixing.

Nothing outside this package imports it.
"""
