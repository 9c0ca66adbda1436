"""Structured Streaming jobs. Each keeps its checkpoint in its output folder and resumes from it."""
