"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface on DataFrames and the
job that applies it to the stored tables.
"""
