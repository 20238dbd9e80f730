"""Structured Streaming jobs that keep annotation tables current."""
