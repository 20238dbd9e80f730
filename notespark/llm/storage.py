"""Tables and files in the folder that all executors share."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Where the setting is missing, a session on a single machine gets a temporary
    folder of its own.  On a cluster the executors would not see it, so a RuntimeError
    asks for the setting."""
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="notespark-"))
        base = context.getCheckpointDir()
    base = base if "://" in base or base.startswith("file:") else f"file://{base}"
    return f"{base}/{uuid.uuid4().hex}"


def written(frame: DataFrame, *partition_by: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation."""
    path = f"{shared_folder(frame.sparkSession)}/table"
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def file_system(folder: str):
    """(file system, path) of a folder, for tasks that read or write files themselves."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/")
                                  and not folder.startswith("file://") else folder)


def put_file(folder: str, name: str, content: bytes) -> None:
    """Write a file under a temporary name, then rename it.

    A task that runs twice leaves one whole file, and readers never see part of one."""
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    hidden = posixpath.join(root, f"_{name}.{uuid.uuid4().hex}")
    with system.open_output_stream(hidden) as out:
        out.write(content)
    system.move(hidden, posixpath.join(root, name))


def files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """(file, content) of the files in ``folder`` that match ``pattern``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return found.select(file_name("path").alias("file"), "content")


def file_name(path: str) -> Column:
    return F.element_at(F.split(path, "/"), -1)
