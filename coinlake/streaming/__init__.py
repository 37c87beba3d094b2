"""Structured Streaming jobs: landing files into bronze, bronze into silver and gold."""
