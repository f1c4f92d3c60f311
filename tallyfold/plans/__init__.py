"""Batch reports over the ledger, one module per subject area.

Each report is a function from DataFrames to a DataFrame. Its ``*_query`` wrapper runs it on the
tables in a data directory, and ``sql/`` contains the equivalent SQL query.
"""
