"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and, where it
has one, the named query that applies it to a folder of tables. Nothing
outside this package imports it.
"""
