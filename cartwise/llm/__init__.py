"""Preparation of language-model training data: chat formatting, deduplication, personal data
and secrets, quality, licences, tokenisation and packing.

Each module holds one operator with a general interface on DataFrames, and a job of
(spark, tables_folder) that applies it to a whole table.
"""
