"""Incremental section annotation that resumes without losses or repeats.

The state is one parquet folder of runs, ``runs/run_id=<id>/kind=<...>``.  A run
holds the sections of the notes it annotated (``kind = 'result'``) and
one coverage row per such note (``kind = 'coverage'``), written together
into a private staging folder and published with a single folder
rename, which is atomic on HDFS-like and local file systems.  A run that
stops before the rename leaves nothing visible, so the next run simply
redoes its notes; a published run is never redone, because later runs
skip every ``row_id`` already covered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import segment_sections
from notespark.sinks.tables import name_results
from notespark.sources.notes import spread_distinct

SECTION_COLUMNS = ["doc_id", "seq", "section_id", "span_begin", "span_end", "span_text"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _has_runs(spark: SparkSession, runs: str) -> bool:
    _, p, fs = _fs(spark, runs)
    return fs.exists(p) and any(s.getPath().getName().startswith("run_id=") for s in fs.listStatus(p))


def covered_notes(spark: SparkSession, state_folder: str) -> DataFrame | None:
    runs = f"{state_folder.rstrip('/')}/runs"
    if not _has_runs(spark, runs):
        return None
    return spark.read.parquet(runs).where(F.col("kind") == "coverage").select("row_id")


def read_sections(spark: SparkSession, state_folder: str) -> DataFrame:
    runs = f"{state_folder.rstrip('/')}/runs"
    return spark.read.parquet(runs).where(F.col("kind") == "result").select(*SECTION_COLUMNS)


def incremental_sections_job(spark: SparkSession, note_events: DataFrame, section_refs: DataFrame,
                             state_folder: str, table: str | None = None,
                             n_tasks: int | None = None) -> DataFrame:
    """Annotate the notes not yet covered and publish them as one new run.

    ``table`` names the sections of all runs in the catalog.  Which notes are new is
    found from their ids, so texts of covered notes are neither moved nor sorted."""
    root = state_folder.rstrip("/")
    events = note_events.select(F.col("row_id").alias("doc_id"), "doc_type", "text")
    done = covered_notes(spark, root)
    if done is not None:
        new = note_events.select(F.col("row_id").alias("doc_id")).distinct().join(
            done.withColumnRenamed("row_id", "doc_id"), "doc_id", "left_anti")
        events = events.join(new, "doc_id", "left_semi")
    notes = spread_distinct(events, n_tasks)
    sections = segment_sections(notes, load_section_dictionary(section_refs))
    result = sections.select(F.lit("result").alias("kind"), F.lit(None).cast("bigint").alias("row_id"),
                             *SECTION_COLUMNS)
    cover = notes.select(F.lit("coverage").alias("kind"), F.col("doc_id").alias("row_id"),
                         *[F.lit(None).cast(result.schema[c].dataType).alias(c) for c in SECTION_COLUMNS])
    run_id = uuid.uuid4().hex
    stage = f"{root}/_staging/run-{run_id}"
    # Coverage rows get their own sub-folder, so the next run reads only them.
    result.unionByName(cover).write.mode("errorifexists").partitionBy("kind").parquet(stage)
    jvm, src, fs = _fs(spark, stage)
    dst = jvm.org.apache.hadoop.fs.Path(f"{root}/runs/run_id={run_id}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish run {run_id}")
    out = read_sections(spark, root)
    if table:
        name_results(spark, table, f"{root}/runs", SECTION_COLUMNS)
    return out
