"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames of documents, pages, vectors or
chat messages; ``jobs`` applies them to tables in a folder.
"""
