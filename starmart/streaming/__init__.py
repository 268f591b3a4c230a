"""Streaming loads into the warehouse, built on Structured Streaming."""
