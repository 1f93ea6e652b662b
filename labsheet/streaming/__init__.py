"""Incremental imports driven by Structured Streaming over the landing listing."""
