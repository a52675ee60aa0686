"""Operators that turn a document table into training data for language models.

Each module holds one operator on a DataFrame of documents; ``jobs`` applies
them to a folder of stored tables with production parameters.  Nothing outside
this package imports it.
"""
