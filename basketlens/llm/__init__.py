"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: toxicity scores, near-duplicate
search, removal of repeated passages, mixing of sources, packing into sequences, and more.
Operators take DataFrames and column names; ``queries`` applies them to a folder of tables.
"""
