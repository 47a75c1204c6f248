"""Helpers for tuning Spark execution plans: shared scratch tables, joins and output file counts."""
