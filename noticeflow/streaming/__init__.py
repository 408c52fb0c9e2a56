"""Structured Streaming jobs over landed feed pages and model replies."""
