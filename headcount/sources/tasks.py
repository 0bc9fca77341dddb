"""Helpers for Python workers: distributing this library and accessing files in shared storage.

Spark's built-in writers control file naming and framing. The few formats they can't produce are
written directly from tasks, using Arrow file systems.
"""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from headcount.sources import files
from headcount.sources.scratch import new_folder

Batches = Iterator[pa.RecordBatch]

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("headcount", resources.files("headcount"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_folder(spark, 'library')}.zip"
    files.create_file_atomically(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark's idle workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, then move it to ``uri``, replacing any existing file."""
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
