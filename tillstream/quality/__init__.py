"""Data quality audits of inputs and outputs, to detect data that the jobs would drop or parse incorrectly."""
