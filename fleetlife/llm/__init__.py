"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Row-wise operators are column expressions,
so they preserve other columns. The remaining operators select only the columns they specify.
"""
