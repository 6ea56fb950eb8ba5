"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator as functions of DataFrames; ``jobs`` applies
them to the stored tables ``documents``, ``benchmark`` and ``labels``.
"""
