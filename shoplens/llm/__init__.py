"""Operators that prepare text corpora for language-model training.

Each module is one operator with a general interface of its own and a job of
``(spark, root)`` that applies it to a whole table of the folder ``root``.
"""
