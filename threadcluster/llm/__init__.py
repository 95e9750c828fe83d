"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface on DataFrames;
:mod:`threadcluster.llm.jobs` applies them to the tables of a data folder.
Operators read ``doc_id`` and ``text`` and ignore every other column, so extra
columns may carry any name.
"""
