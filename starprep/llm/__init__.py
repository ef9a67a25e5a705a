"""Operators that turn raw web text into training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame with its
parameters as keyword arguments, and a ``run_...`` job that applies it to the
``documents`` or ``pages`` table of a folder.  Nothing outside this package imports it.
"""
