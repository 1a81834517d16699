"""Corpus preparation for language-model training: filtering, deduplication, redaction, tokenisation and packing.

The rest of the library does not depend on this package.
"""
