"""File I/O on cluster storage for images, model weights and small reports."""

import io
import json
import logging
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Folder:
    """A folder on local or shared storage, serialisable for tasks. Names are relative to it."""

    storage: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve a path as Spark does, using the default file system if it has no scheme."""
        if not re.match(r"\w+:/", path):
            default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
                "fs.defaultFS"
            )
            if default_fs.startswith("file:"):
                path = os.path.abspath(path)
            elif not path.startswith("/"):
                raise ValueError(f"paths on shared storage must be absolute: {path}")
            path = default_fs.rstrip("/") + path
        scheme, rest = path.split(":", 1)
        if scheme == "file":
            return cls(fs.LocalFileSystem(), "/" + rest.strip("/"))
        storage, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
        )
        return cls(storage, root.rstrip("/"))

    def entries(
        self, name: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, bool]]:
        """List a subfolder as (name, is_folder) pairs. A missing folder yields nothing.

        Mounted storage is listed lazily; Arrow lists other storage one full folder at a time.
        """
        for path, is_folder in (
            self._children(self._locate(name)) if self.exists(name) else ()
        ):
            child = path[len(self.root) :].lstrip("/")
            yield child, is_folder
            if is_folder and recursive:
                yield from self.entries(child, recursive)

    def exists(self, name: str = "") -> bool:
        """Return whether a file, a subfolder or the folder itself exists."""
        return (
            self.storage.get_file_info(self._locate(name)).type != fs.FileType.NotFound
        )

    def create(self, name: str = "") -> None:
        """Create a subfolder or the folder itself."""
        self.storage.create_dir(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self._locate(new_name))
        self.storage.move(self._locate(name), self._locate(new_name))

    def reading(self, name: str) -> NativeFile:
        """Open a file as an input stream."""
        return self.storage.open_input_stream(self._locate(name), compression=None)

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Open an output stream for a new file, staged at a temporary path and moved on success."""
        target = self._locate(name)
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        self.storage.create_dir(parent)
        with self.storage.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        self.storage.move(temp_path, target)

    def read(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        with self.reading(name) as source:
            return source.read()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file atomically.

        Rewriting identical content is a no-op, so task retries are safe. Raises
        ``FileExistsError`` if the file exists with different content.
        """
        if not self.exists(name):
            with self.writing(name) as sink:
                sink.write(content)
        elif self.read(name) != content:
            raise FileExistsError(self._locate(name))

    def read_json(self, name: str) -> Any:
        """Read one JSON document."""
        return json.loads(self.read(name))

    def write_json(self, name: str, document: Any) -> None:
        """Write one JSON document."""
        self.write(name, json.dumps(document).encode())

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        """Read named arrays from a numpy archive."""
        with np.load(io.BytesIO(self.read(name))) as archive:
            return dict(archive)

    def write_arrays(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        """Write named arrays as a numpy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        self.write(name, buffer.getvalue())

    def _children(self, path: str) -> Iterator[tuple[str, bool]]:
        if isinstance(self.storage, fs.LocalFileSystem):
            with os.scandir(path) as entries:
                yield from ((entry.path, entry.is_dir()) for entry in entries)
        else:
            entries = self.storage.get_file_info(fs.FileSelector(path))
            yield from (
                (entry.path, entry.type == fs.FileType.Directory) for entry in entries
            )

    def _locate(self, name: str) -> str:
        if not name:
            return self.root
        # Names often come from input data, so guard against path traversal.
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"not a name inside the folder: {name!r}")
        return f"{self.root}/{name}"


def write_report(
    spark: SparkSession, folder: str, name: str, metrics: Mapping[str, Any]
) -> None:
    """Log a job's summary metrics and write them to ``<folder>/<name>.json``."""
    logging.getLogger(__name__).info("%s: %s", name, metrics)
    Folder.at(spark, folder).write_json(f"{name}.json", dict(metrics))


def build_once(spark: SparkSession, path: str, build: Callable[[str], None]) -> str:
    """Return the completed build folder under ``path``, calling ``build`` only if there is none.

    Each attempt writes to a unique folder, so partial output never blocks a retry.
    """
    folder = Folder.at(spark, path)
    if not folder.exists("complete.json"):
        attempt_id = uuid.uuid4().hex
        build(f"{path}/{attempt_id}")
        folder.write_json("complete.json", attempt_id)
    return f"{path}/{folder.read_json('complete.json')}"
