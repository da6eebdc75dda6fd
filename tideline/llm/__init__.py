"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of texts; ``jobs`` applies them to
the tables of a folder.
"""
