"""Operators that turn a raw text corpus into training data for language models.

Each operator has its own module and works on DataFrames or columns; `queries` applies them to the
tables in an input directory. Nothing in the rest of the library depends on this package.
"""
