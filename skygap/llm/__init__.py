"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; pages have ``page_id``, ``url`` and ``html``.
Operators that add columns overwrite existing columns of the same name and preserve all others.
Nothing else in the library depends on this package.
"""
