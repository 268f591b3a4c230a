"""Jobs that build, load, maintain and audit the analytical database."""
