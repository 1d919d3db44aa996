"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, plus a thin job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
