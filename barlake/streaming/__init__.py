"""Structured Streaming jobs over the bar topic and the trade feed."""
