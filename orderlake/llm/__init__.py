"""Operators that prepare text for training language models.

Each module holds one operator, which takes a DataFrame with an identifier and a
text column and returns a DataFrame keyed by that identifier.  ``jobs`` applies
them with production settings to the tables of a corpus folder.
"""
