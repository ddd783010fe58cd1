"""Structured Streaming forms of the jobs: the same operators over streaming
DataFrames, with watermarks, checkpoints and idempotent sinks."""
