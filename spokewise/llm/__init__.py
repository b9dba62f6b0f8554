"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Output columns overwrite input columns of the same name,
and all other columns pass through unchanged. `queries` applies each operator to its table.
"""
