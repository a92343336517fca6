"""Binary files that tasks write to and read from a folder shared by the cluster.

Tasks give every file a name of its own and return it as a row. Only names in
the committed table of such rows count, so a file left behind by a lost or
repeated task is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from salesmart.session import fresh_dir


def unique_name(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, making its folder."""
    system, path = open_fs(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_random(uri: str) -> pa.NativeFile:
    system, path = open_fs(uri)
    return system.open_input_file(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 20) -> Iterator[None]:
    """Hand rows to Python in batches of about 1 MB, so that long texts don't fill a worker's memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into a new table of the shared work folder, and read back.

    Later steps start from these files, so a lost executor costs no more than
    the step it worked on.
    """
    path = fresh_dir(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
