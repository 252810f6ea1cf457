"""Operators that prepare text corpora for training language models.

Each takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, null text is
treated as empty, empty input produces empty output, other columns pass through unchanged, and added
columns overwrite input columns of the same name.
"""
