"""Data sources and sinks: files, relational databases, warehouses and backups."""
