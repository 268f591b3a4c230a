"""Column expressions for cleaning, parsing, arithmetic and formatting; all run inside the JVM."""
