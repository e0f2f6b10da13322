"""Preparing text corpora for language-model training.

Operators over plain tables of documents, conversations and vectors.  Each module
holds one of them and works on DataFrames or columns; ``jobs`` applies them to the
tables below a folder.  Nothing else in the library imports this package.
"""
