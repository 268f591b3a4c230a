"""Star schema loading: schema definitions, full loads and incremental updates."""
