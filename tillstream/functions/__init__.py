"""Column expressions for strings, amounts, dates and CSV records. They never raise on malformed input."""
