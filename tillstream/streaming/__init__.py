"""Utilities for starting, resuming and monitoring Structured Streaming queries."""
