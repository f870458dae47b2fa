"""Operators that turn a raw text corpus into training data for language models.

Documents are passed as a DataFrame with an integer ``doc_id`` and a string ``text``. Extra columns
are ignored unless an operator explicitly uses them, so they cannot collide with output columns.
"""
