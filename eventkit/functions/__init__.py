"""Column expressions: time helpers, identifiers and payload codecs."""
