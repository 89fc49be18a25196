"""Structured Streaming jobs: continuous loan scoring and running rule counts."""
