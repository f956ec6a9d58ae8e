"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder. Operators read only the columns that they name, so tables
may carry further columns, whatever they are called.
"""
