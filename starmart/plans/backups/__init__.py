"""Jobs that back up and restore databases."""
