"""Structured Streaming jobs. Each resumes from its checkpoint after a stop or a failure."""
