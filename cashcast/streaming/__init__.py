"""Structured Streaming jobs over landing statement lines and forecast requests."""
