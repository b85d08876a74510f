"""Operators that turn a document corpus into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Extra columns may have any
name, and an operator that adds a column overwrites any existing column of that name. Nothing else
in the library depends on this package.
"""
