"""Individual pipeline steps, each run in isolation against the stored tables.

Use these to debug unexpected job output by finding the step that changed a value or dropped a row.
"""
