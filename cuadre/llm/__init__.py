"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a query function of
``(spark, data_dir)`` that applies it to a folder's tables. Nothing else in the
library imports this package.
"""
