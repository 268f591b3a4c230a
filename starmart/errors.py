"""Exceptions raised by Starmart."""


class StarmartError(Exception):
    """Base class for all Starmart errors."""


class LocationError(StarmartError):
    """A write would modify a protected location."""


class SchemaError(StarmartError):
    """A table or column is missing or does not match its declared schema."""


class BackupError(StarmartError):
    """A backup is missing, incomplete or corrupt, or its target is already in use."""


class LoadError(StarmartError):
    """A load would write, or has written, rows that are inconsistent with its source."""


class ModelError(StarmartError):
    """A semantic model or query is ambiguous or would produce incorrect aggregates."""
