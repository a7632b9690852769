"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Those that report
return ``doc_id`` with their own columns, and those that filter return the caller's columns, so no
name ever clashes. ``queries`` applies each of them to the tables of a folder.

Nothing else in the library imports this package. Its tasks also need ``regex``, ``tokenizers`` and
``xxhash``.
"""
