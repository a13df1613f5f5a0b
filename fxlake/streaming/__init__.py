"""Structured Streaming forms of the load cycle and the landing-log monitors."""
