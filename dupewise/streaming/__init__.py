"""Structured Streaming jobs that keep catalog results current as rows arrive."""
