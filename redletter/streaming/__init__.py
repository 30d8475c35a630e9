"""Structured Streaming jobs that keep lake tables current and resume from their checkpoints."""
