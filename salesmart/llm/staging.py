"""Tables and folders that jobs share between stages, under the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import scratch_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder that driver and executors share."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so later stages neither repeat nor lose its work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str):
    """The ``pyarrow`` file system and path of a folder, for tasks that write or read plain files."""
    from pyarrow import fs

    return fs.FileSystem.from_uri("file:///" + uri[6:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def write_file(uri: str, name: str, write) -> None:
    """Let ``write(stream)`` fill a file under another name, then give it its own.

    A task that is repeated, or runs twice at once, replaces the file by the same
    content, and readers never see half of it.
    """
    files, folder = open_folder(uri)
    files.create_dir(folder, recursive=True)
    partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(partial) as stream:
        write(stream)
    files.move(partial, f"{folder}/{name}")
