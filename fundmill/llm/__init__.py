"""Preparation of text corpora for language-model training. Nothing else in the library depends on it.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns may
have any name: reporting operators ignore them, and cleaning operators pass them through.
"""
