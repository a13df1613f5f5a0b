"""Readers with declared schemas and the provider body parsers."""
