"""Batch job entry points. Each takes input and output paths.

Rerunning a job overwrites its output. Incremental jobs skip already processed batches by name.
"""
