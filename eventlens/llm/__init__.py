"""Preparing text and embeddings for training language models.

Each module holds one operator over a table of documents (or vectors): it takes a
DataFrame and returns a DataFrame, and a ready-to-run job that applies it to the
``documents`` or ``embeddings`` table of a folder.
"""
