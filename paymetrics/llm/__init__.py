"""Operators that turn a corpus of documents into training data.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to the tables of a folder.
"""
