"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They select only the
columns they need, so extra columns never collide with internal ones. ``queries`` applies each operator to the
tables in a data folder. Nothing outside this package depends on it.
"""
