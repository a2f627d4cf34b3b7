"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""
