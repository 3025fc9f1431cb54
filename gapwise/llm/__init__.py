"""Prepare a text corpus for language-model training: score, filter, deduplicate, mix and pack.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII
whitespace, and a null text has no words. Each operator selects only the columns it needs, so extra
input columns cannot collide with its internal ones.
"""
