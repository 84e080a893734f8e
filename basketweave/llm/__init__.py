"""Operators that turn a raw text corpus into training data for language models.

A *document table* has a bigint ``doc_id`` and a string ``text``. Operators that report on documents
ignore all other columns, regardless of name; those that filter or rewrite documents preserve them.
A *word* is a run of characters other than ASCII whitespace.

A *vector table* has a bigint ``vec_id`` and an ``embedding``, an array of floats or doubles. All
other columns are ignored.

Nothing else in the library depends on this package.
"""
