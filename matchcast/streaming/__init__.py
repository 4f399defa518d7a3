"""Structured Streaming jobs. Each keeps its checkpoint inside its output folder."""
