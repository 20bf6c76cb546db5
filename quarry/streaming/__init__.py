"""Structured Streaming jobs: file sources read as streams, stateful operators and idempotent sinks."""
