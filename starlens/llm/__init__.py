"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator on DataFrames and, at its end, the named query that applies
it to the tables of a folder. Nothing outside this package imports it.
"""
