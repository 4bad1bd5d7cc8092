"""Column expressions: the message codec and per-bar arithmetic."""
