"""Structured Streaming jobs that process rows on arrival, so late data is never dropped."""
