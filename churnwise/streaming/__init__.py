"""Structured Streaming jobs: request scoring and prediction-log summaries."""
