"""Operators that prepare large text collections for language-model training.

Every module holds one operator over a table of documents or conversations and
a ready-made job ``job(spark, data_dir) -> DataFrame`` that applies it to a
whole table.
"""
