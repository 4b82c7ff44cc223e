"""Structured Streaming jobs that keep tables current between the daily loads."""
