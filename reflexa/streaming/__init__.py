"""Structured Streaming jobs: topic capture, archiving, window summaries, late counts."""
