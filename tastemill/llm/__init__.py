"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (a DataFrame and
column names in, a DataFrame out) and a function of ``(spark, tables_dir)``
that applies it to its whole table. Nothing else in the library imports this
subpackage.
"""
