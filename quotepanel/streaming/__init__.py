"""Structured Streaming jobs over landed lines and forecasts."""
