"""Structured Streaming jobs that incrementally update results from incoming post and score files."""
