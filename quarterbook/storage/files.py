"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

from quarterbook.session import unique_name


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any Spark part file in `folder`, or None, without listing all files up front."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        path = entries.next().getPath()
        if path.getName().startswith("part-"):
            return path.toString()
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, creating parent directories as needed."""
    staging_path = f"{path}.{unique_name('draft')}"
    fs, hadoop_path = get_filesystem_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory `draft` to `path`, which must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        get_filesystem_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"Could not move {draft} to {path}")


def base_name(path: str) -> str:
    """Return the final component of a path."""
    return path.rsplit("/", 1)[-1]
