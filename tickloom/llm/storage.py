"""Direct binary file I/O from Spark tasks, on a mounted directory or any filesystem that Arrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tickloom.sources import files


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, which must be new or empty to avoid overwriting data."""
    if files.list_dir(spark, folder):
        raise FileExistsError(f"will not write into {folder}, which is not empty")
    return files.qualify_path(spark, folder)


def get_local_path(uri: str) -> str | None:
    """Return the path of a `file:` URI, or None for any other scheme."""
    match = re.fullmatch(r"file:(?://)?(/.*)", uri, re.DOTALL)
    return match and match[1]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := get_local_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to `uri` once the write completes.

    Each task attempt writes its own hidden file, so failed or speculative attempts cannot corrupt the output.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
