"""shoplake: a Spark-native conversion lake for an online shop.

Landed order exports (CSV) and page events (JSON lines) are typed into
bronze tables, deduplicated into partitioned silver tables and published as a
daily conversion fact (gold), plus a set of traffic, customer, data-quality and
streaming reports built on the same layers.  Every step is a DataFrame or
Structured Streaming plan made of built-in Spark expressions.
"""

__version__ = "0.1.0"
