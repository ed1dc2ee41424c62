"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function on DataFrames; ``queries`` applies
them to a folder of exports. Nothing outside this package imports it.
"""
