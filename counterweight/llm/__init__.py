"""Operators that turn a raw text corpus into training data for language models.

Operators take a *documents* table with an integer ``doc_id`` and a ``text`` column, and read only
their documented columns. Any other column is ignored or passed through, regardless of its name.
Null text is treated as empty unless documented otherwise, texts are never truncated, and empty
input produces empty output.

The rest of the library does not depend on this package.
"""
