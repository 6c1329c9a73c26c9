"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a function of DataFrames with its own
parameters, and a small ``query`` function that applies it to the stored
``documents`` (or ``embeddings``) table and returns one row per document.
Nothing else in the library imports this subpackage.
"""
