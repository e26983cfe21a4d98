"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with an integer ``doc_id`` and a string ``text``.
Operators that annotate documents preserve all other columns and overwrite any existing column
that has the same name as an output column.
"""
