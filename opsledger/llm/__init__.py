"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Documents are rows with an
integer ``doc_id`` and a ``text``; further columns are carried or ignored.
"""
