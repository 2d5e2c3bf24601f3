"""Structured Streaming jobs that keep the cleaned readings, event order and leg exposure current."""
