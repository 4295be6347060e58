"""Structured Streaming jobs over the candle feed."""
