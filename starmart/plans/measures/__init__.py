"""Jobs that query the semantic model: relationships, calendars and measures."""
