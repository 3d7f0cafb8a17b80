"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Other columns are never read, so their
names cannot cause conflicts; when an operator passes them through, its own output columns take precedence.
Empty input produces an empty result.
"""
