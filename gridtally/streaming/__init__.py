"""Structured Streaming loaders for log files and the inbox."""
