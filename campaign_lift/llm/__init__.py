"""Prepare text for language-model training: identify, filter, deduplicate, score, format and pack it.

Nothing else in the library depends on this package.
"""
