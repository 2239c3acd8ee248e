"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Each operator reads only its
documented columns, so other columns can have any name, and treats null text as an empty string.
Nothing else in the library depends on this package.
"""
