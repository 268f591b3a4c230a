"""Starmart: source profiling, star-schema loading, semantic modeling and reporting on Spark."""

__version__ = "0.1.0"
