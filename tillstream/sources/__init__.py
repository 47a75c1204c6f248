"""Readers for topics, CSV folders and stored tables."""
