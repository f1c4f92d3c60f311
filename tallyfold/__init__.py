"""Ledger analytics on Spark: reports, stored tables, streams and models over DataFrames."""

__version__ = "0.2.0"
