"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents or web pages; ``queries`` applies
them to the tables in a folder.
"""
