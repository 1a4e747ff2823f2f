"""Structured Streaming jobs that incrementally update stored results as source files arrive."""
