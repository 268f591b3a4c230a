"""Directory and small-file operations on any file system accessible to Spark."""

import json
import os
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from starmart.errors import LocationError


class Storage:
    """Wrapper for the session's Hadoop file systems. It only deletes directories it allocated."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_array = spark.sparkContext._gateway.new_array
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._own_folders: set[str] = set()

    def resolve(self, location: str) -> str:
        """Return the canonical path: absolute, with its scheme and with local symlinks resolved."""
        fs, path = self._locate(location)
        qualified_path = fs.makeQualified(path)
        if qualified_path.toUri().getScheme() == "file":
            return "file:" + os.path.realpath(qualified_path.toUri().getPath())
        return qualified_path.toString()

    def require_apart(self, target: str, protected: str) -> None:
        """Raise `LocationError` if `target` equals, contains or is inside `protected`."""
        target_uri, protected_uri = (
            self.resolve(path).rstrip("/") + "/" for path in (target, protected)
        )
        if target_uri.startswith(protected_uri) or protected_uri.startswith(target_uri):
            raise LocationError(
                f"{target} overlaps {protected}, which must stay unchanged"
            )

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, path = self._locate(directory)
        fs.mkdirs(path)

    def list_names(self, directory: str) -> list[str]:
        """Return sorted, non-hidden entry names, or an empty list if the directory is missing."""
        fs, path = self._locate(directory)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def read_json(self, location: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        return json.loads(self.read_bytes(location)) if self.exists(location) else None

    def write_json(self, location: str, document: Any) -> None:
        self.write_bytes(location, json.dumps(document, indent=2).encode())

    def read_bytes(self, location: str) -> bytes:
        fs, path = self._locate(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        fs, path = self._locate(location)
        temp_path = self._path(path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        rename_enum = self._hadoop.Options.Rename
        options = self._new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._settings
        )
        file_context.rename(temp_path, path, options)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique directory path under `parent` that `discard` may later delete."""
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(directory)
        return directory

    def discard(self, directory: str) -> None:
        """Recursively delete a directory allocated by `new_folder`."""
        if directory not in self._own_folders:
            raise LocationError(f"{directory} was not made by this run")
        fs, path = self._locate(directory)
        fs.delete(path, True)
        self._own_folders.remove(directory)

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path
