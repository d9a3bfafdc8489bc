"""Structured Streaming monitors that keep audit results current as rows arrive."""
