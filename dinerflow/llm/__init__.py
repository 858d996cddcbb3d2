"""Corpus preparation for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``)
or pages (``page_id``, ``url``).  Operators read only the columns they name, so
extra columns never clash with their own.  A null text counts as an empty one.
"""
