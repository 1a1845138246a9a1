"""Structured Streaming jobs over arriving files, with restartable checkpoints and changelog sinks."""
