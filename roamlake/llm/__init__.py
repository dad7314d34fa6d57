"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with a text
column; ``queries`` applies them to the tables of a folder.
"""
