"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents and, at its end, the query that
applies it to a whole snapshot folder. Nothing else in the library imports this package.
"""
