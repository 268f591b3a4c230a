"""Streaming jobs that process all available source data and then stop."""
