"""Structured Streaming jobs that incrementally update the medallion layers and monitors as files arrive."""
