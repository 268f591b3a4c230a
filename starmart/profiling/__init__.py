"""Data profiling for a source database: schema, values, keys and lookup tables.

Every profiler takes a mapping from table name to DataFrame and returns a DataFrame.
"""
