"""Batch analyses of spend, merchants, cards and fraud."""
