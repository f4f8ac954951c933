"""Structured Streaming jobs that keep derived balances and states current as rows arrive."""
