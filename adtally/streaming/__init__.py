"""Structured Streaming jobs: incremental loads and live fetch monitoring."""
