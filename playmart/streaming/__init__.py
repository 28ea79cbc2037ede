"""Structured Streaming jobs that keep tables up to date regardless of batching or restarts."""
