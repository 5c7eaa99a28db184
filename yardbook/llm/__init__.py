"""Operators that prepare a text corpus for training a language model.

Document tables have an integer ``doc_id`` column and a ``text`` column. Per-document operators are
column functions, so they add no shuffle and cannot cause column name collisions. All other
operators select their required columns first.
"""
