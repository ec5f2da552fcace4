"""Prepare text corpora for language model training: cleaning, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this package.
"""
