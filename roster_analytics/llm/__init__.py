"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame-in, DataFrame-out interface and
a job of ``(spark, data_dir)`` that applies it to a whole stored table.
"""
