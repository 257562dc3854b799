"""Operators that turn a raw corpus into training data for language models.

Nothing outside this package depends on it. Unless documented otherwise, each operator takes a
DataFrame with `doc_id` and `text` columns. Other columns are passed through or ignored, and an
output column replaces any input column of the same name.
"""
