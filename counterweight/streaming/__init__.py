"""Structured Streaming jobs that clean, count and score forms as they arrive."""
