"""Structured Streaming jobs that keep staging and sales aggregates current as files arrive."""
