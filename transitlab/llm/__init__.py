"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them to the
``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` tables.
"""
