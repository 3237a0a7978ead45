"""Operators that turn a raw text corpus into training data for language models.

Each operator selects only the columns it needs, so extra input columns never cause name collisions.
See ``README.md`` in this package for an overview.
"""
