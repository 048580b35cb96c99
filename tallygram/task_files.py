"""Direct file access from tasks, for byte-range reads and writes without a rename.

Spark's readers and writers support neither, so these operations use PyArrow. It supports local disks, HDFS, S3, GCS
and Azure, using credentials from the executor's environment.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder`` with ``path``, ``modificationTime``, ``length`` and ``content``.

    Empty and hidden files are skipped. Files are only opened if ``content`` is selected.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def listing_digest(spark: SparkSession, folder: str) -> str:
    """Return a digest that changes whenever a file under ``folder`` is added, removed or rewritten."""
    digest_sql = "concat_ws(':', count(*), sum(length), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return list_files(spark, folder).selectExpr(digest_sql).first()[0]


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def is_reachable(path: str) -> bool:
    """Return whether a fully qualified path exists and is accessible through PyArrow."""
    try:
        fs, fs_path = resolve_filesystem(path)
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def open_at_offset(path: str, offset: int = 0) -> pa.NativeFile:
    """Open a file for reading raw bytes, starting at ``offset``."""
    fs, fs_path = resolve_filesystem(path)
    stream = fs.open_input_file(fs_path)
    stream.seek(offset)
    return stream


def create(folder: str, name: str) -> pa.NativeFile:
    """Create a file for writing raw bytes. ``name`` must be unique across task attempts."""
    fs, fs_path = resolve_filesystem(folder)
    fs.create_dir(fs_path)
    return fs.open_output_stream(f"{fs_path}/{name}", compression=None)
