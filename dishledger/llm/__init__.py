"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Each operator reads only its documented
columns, so other columns can have any name. See `README.md` in this package for an overview.
"""
