"""Operators for preparing language-model training data: tokenizing, deduplication, extraction, search.

Each module holds one operator with a general interface over DataFrames. Nothing else in the library
imports this package.
"""
