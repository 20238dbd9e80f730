"""Streaming annotation of notes as they reach the note store.

Notes arrive as parquet files in a folder, in any order, late and
repeated.  Per-note annotation needs windows over a note's spans, which
streaming aggregations cannot express, so every micro-batch is handled
with ``foreachBatch`` by the same batch operators used elsewhere.

Exactly-once results come from three rules:

* the stream's checkpoint records which files each batch took, so a
  restarted query resumes with the next unprocessed file;
* a batch writes into its own folder ``batch_id=<n>`` with overwrite, so
  a batch replayed after a failure replaces its own partial output
  instead of adding to it;
* the stream drops notes whose ``row_id`` came before.  The ids seen so far
  are keyed state in the checkpoint, so a batch looks up only its own ids
  and takes no longer after years of history.

With ``build_session`` that state lies on the executors' disks, not in
their memory.  Copies of one note within a batch meet in one task, which
reads them one by one; ``max_files_per_batch`` bounds how many there can be.

The sink is a parquet folder ``batch_id=<n>``; readers use ``read_results``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notespark.operators.deid import apply_groups, phi_groups
from notespark.operators.phi_rules import load_phi_rules
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import segment_sections
from notespark.sinks.tables import name_results

RESULT = "result"


def read_results(spark: SparkSession, sink: str) -> DataFrame:
    """The result rows written so far (without the bookkeeping columns)."""
    df = spark.read.parquet(sink).where(F.col("kind") == RESULT)
    return df.drop("kind", "batch_id")


def note_stream(spark: SparkSession, source: str, schema, max_files_per_batch: int | None = None) -> DataFrame:
    """Read note-export parquet files landing in ``source`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source)


def annotate_stream(stream: DataFrame, sink: str, checkpoint: str,
                    annotate: Callable[[DataFrame], DataFrame],
                    columns: list[str], trigger_once: bool = False, table: str | None = None) -> StreamingQuery:
    """Run ``annotate`` over each batch of new, distinct notes and write to ``sink``.

    ``table`` names the rows of all batches in the catalog.

    ``annotate`` takes notes (``doc_id`` and the export's columns) and
    returns rows with ``columns``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        notes = batch.withColumnRenamed("row_id", "doc_id").persist(StorageLevel.DISK_ONLY)
        try:
            notes.count()  # updates the state once, before the annotators read the notes several times
            annotate(notes).select(F.lit(RESULT).alias("kind"), *columns).write.mode("overwrite") \
                .parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        finally:
            notes.unpersist()
        if table:
            name_results(batch.sparkSession, table, sink, columns)

    new = stream.where(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    writer = new.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_segment_sections(stream: DataFrame, section_refs: DataFrame, sink: str,
                            checkpoint: str, trigger_once: bool = False, table: str | None = None) -> StreamingQuery:
    """Keep a sections table current as notes arrive."""
    dictionary = load_section_dictionary(section_refs)
    return annotate_stream(
        stream.select("row_id", "doc_type", "text"), sink, checkpoint,
        lambda notes: segment_sections(notes, dictionary),
        ["doc_id", "seq", "section_id", "span_begin", "span_end", "span_text"], trigger_once, table)


def stream_deidentify_notes(stream: DataFrame, phi_patterns: DataFrame, phi_terms: DataFrame,
                            sink: str, checkpoint: str, trigger_once: bool = False,
                            table: str | None = None) -> StreamingQuery:
    """Keep a de-identified note table current as notes arrive."""
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)

    def mask(notes: DataFrame) -> DataFrame:
        return apply_groups(notes.select("doc_id", "text"), phi_groups(notes, rules, terms))
    return annotate_stream(stream.select("row_id", "doc_type", "text"), sink, checkpoint, mask,
                           ["doc_id", "text", "n_redactions"], trigger_once, table)


def stream_phi_counts_hourly(stream: DataFrame, phi_patterns: DataFrame, phi_terms: DataFrame,
                             sink: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Per-batch partial counts of identifier groups per store hour and label.

    Each note is counted once, in the hour of its own ``store_time``, in
    the batch that first sees it, however late that is; ``hourly_counts``
    adds the partial counts up, so no watermark is needed.
    """
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)

    def count(notes: DataFrame) -> DataFrame:
        timed = notes.where(F.col("store_time").isNotNull())
        groups = phi_groups(timed, rules, terms)
        per_note = groups.groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("n"))
        hours = timed.select("doc_id", F.window("store_time", "1 hour")["start"].alias("window_start"))
        return per_note.join(hours, "doc_id").groupBy("window_start", "label").agg(
            F.sum("n").alias("n_groups"), F.count(F.lit(1)).alias("n_notes"))
    return annotate_stream(stream.select("row_id", "doc_type", "store_time", "text"), sink, checkpoint,
                           count, ["window_start", "label", "n_groups", "n_notes"], trigger_once)


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Final counts per (window_start, label) from the partial rows in ``sink``."""
    return read_results(spark, sink).groupBy("window_start", "label").agg(
        F.sum("n_groups").cast("long").alias("n_groups"), F.sum("n_notes").cast("long").alias("n_notes"))
