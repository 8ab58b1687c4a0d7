"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a general function over a DataFrame, and a
query function of ``(spark, tables_folder)`` that applies it to a whole table
with production parameters.
"""
