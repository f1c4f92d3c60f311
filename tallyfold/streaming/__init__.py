"""Structured Streaming jobs that incrementally update result tables as rows arrive.

A ledger must not drop late data, so no job uses a watermark. All state is managed by Spark's own
operators, in RocksDB wherever it grows with the row count. Results are plain Parquet, either
appended by Spark's file sink or upserted by overwriting the shards that a micro-batch affects.
"""
