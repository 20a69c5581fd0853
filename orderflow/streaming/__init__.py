"""Structured Streaming jobs of the order flow."""
