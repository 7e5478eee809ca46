"""Operators that prepare text corpora for language-model training.

Nothing outside this package (and the corpus pipeline built from it) imports it.
"""
