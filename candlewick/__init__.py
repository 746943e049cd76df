"""Batch and streaming analytics for daily stock prices, on Apache Spark."""

__version__ = "0.1.0"
