"""The bicycle retail chain: its source, star schema, semantic models and business rules."""
