"""Streaming jobs that maintain aggregates and alerts, and handle arbitrarily late data."""
