"""DataFrame -> DataFrame operators; each runs on batch input and, where noted, on streams."""
