"""Text corpus preparation for LLM training: extraction, filtering, deduplication and packing.

Each document is a row with a unique integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, operators ignore all other columns, regardless of their names.
"""
