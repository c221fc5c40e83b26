"""Micro-batch jobs on Structured Streaming: per-batch counts, offsets, archive, windows."""
