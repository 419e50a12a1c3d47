"""Streaming jobs: feed parsing, running counts and preferences, offer requests."""
