"""Structured Streaming jobs over timing, weather and feed data."""
