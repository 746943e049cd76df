"""Readers and writers: price downloads, tables, topics and saved models."""
