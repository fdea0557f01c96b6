"""Structured Streaming jobs over the CSV upload feed."""

__all__ = []
