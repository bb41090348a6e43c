"""A retail order warehouse on Spark: loads, checks and reports over a star schema in Parquet."""

__version__ = "0.1.0"
