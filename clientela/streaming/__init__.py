"""Structured Streaming jobs: landing sheet rows and the till event feed."""
