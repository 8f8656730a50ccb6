"""Operators that turn a raw corpus into training data for language models.

They take DataFrames with `doc_id` and `text` and read only the columns they explicitly name.
Nothing else in the library depends on this package.
"""
