"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function over DataFrames, and beside it the
query that runs it over the landed ``documents`` table.
"""
