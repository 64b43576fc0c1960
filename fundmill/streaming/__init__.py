"""Structured Streaming jobs that incrementally update tables as files, prices and requests arrive."""
