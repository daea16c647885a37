"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames. Operators on documents need an id and a
text column (``doc_id`` and ``text`` unless named otherwise) and read no other column,
so further columns of any name are harmless.
"""
