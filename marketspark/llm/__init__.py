"""Preparation of text for training language models: duplicates, leaks, filters, scans and packing.

Every module holds one operator on a ``documents``-like table (``doc_id``,
``text``) and a ``run_<name>(spark, root)`` that applies it to the tables
stored under ``root``. Operators read the columns they name and ignore others.
"""
