"""Structured Streaming jobs over the live play, correction and score feeds."""
