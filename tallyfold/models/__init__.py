"""Models trained on the ledger, using Spark aggregations for features and MLlib for fitting."""
