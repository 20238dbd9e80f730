"""Operators that prepare text for language-model training.

Each module holds one operator, with a general function of DataFrames and a
query that applies it to a whole table folder."""
