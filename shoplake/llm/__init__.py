"""Operators that turn a document corpus into language-model training data.

Each module holds one operator over DataFrames and the query that applies it
to a folder of corpus tables (``documents.parquet`` and the tables beside it).
"""
