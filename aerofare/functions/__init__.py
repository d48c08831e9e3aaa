"""Column expressions: text parsers and feature rules."""
