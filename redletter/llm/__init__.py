"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``
column. A word is a run of characters other than ASCII whitespace ``[\\x20\\x09-\\x0D]``. Operators
that add columns overwrite input columns with the same names; all others ignore unused columns.

Intermediate results are written as tables under ``spark.checkpoint.dir`` to survive executor loss.
"""
