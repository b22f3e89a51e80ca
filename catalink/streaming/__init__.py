"""Structured Streaming intake of supplier messages."""
