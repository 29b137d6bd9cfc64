"""Operators that turn a table of documents into training data for language models.

They read the columns ``doc_id`` and ``text``. A *word* is a sequence of characters delimited by ASCII whitespace.
Nothing else in the library depends on this package.
"""
