"""Structured Streaming jobs for live readings and station service responses."""
