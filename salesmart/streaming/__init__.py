"""Structured Streaming jobs over landing folders of shredded records or drop-folder files."""
