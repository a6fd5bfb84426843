"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
embeddings; ``jobs`` applies them to the tables of one folder.
"""
