"""Predefined queries over a market data directory, each a function of `(spark, data_dir)`.

The directory contains the Parquet tables defined in `candlewick.queries.market_data`. Queries that
run a full job write to a scratch directory and return the saved output. For results expressible
in SQL, `candlewick.queries.sql` provides an independent DuckDB reference implementation.
"""
