"""Structured Streaming jobs that keep the fact tables current as files arrive."""
