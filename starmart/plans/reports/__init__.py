"""Jobs that build reporting tables."""
