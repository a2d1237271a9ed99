"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the corpus tables and returns compact digests of
their outputs. Nothing else in the library imports this subpackage.
"""
