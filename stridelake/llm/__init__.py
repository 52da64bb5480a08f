"""Operators that prepare a text corpus for training language models.

A documents table has a bigint ``doc_id`` and a string ``text``. Throughout the package, null text
is treated as an empty string, text is always read in full, and empty input produces empty output.
Operators that add columns overwrite input columns of the same name; operators that return a new
schema ignore the columns they don't need.
"""
