"""Structured Streaming jobs over the message stream and the readings table."""
