"""Direct binary file I/O from Spark tasks, on any filesystem that Arrow supports (local, HDFS, S3, GCS)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quarterbook.storage import files


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory, which must not exist yet, and return its fully qualified path for use in tasks."""
    fs, fs_path = files.get_filesystem_and_path(spark, folder)
    if fs.exists(fs_path):
        raise FileExistsError(f"{folder} exists already")
    fs.mkdirs(fs_path)
    return files.qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each task attempt writes its own hidden temporary file, so a lost executor leaves no partial file
    at the target path, and a retried task overwrites the file with an identical one.
    """
    fs, fs_path = _resolve_filesystem(path)
    folder, name = fs_path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)
