"""Operators that turn a table of documents into training data for language models.

Each module holds one operator with a general interface and the query that
applies it to the ``documents`` (or ``embeddings``) table of a data folder.
"""
