"""Structured Streaming jobs that watch a folder and incrementally update stored tables."""
