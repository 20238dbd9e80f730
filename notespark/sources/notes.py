"""Notes: binding, defaults, filters, spreading and counting.

A *note* frame has at least ``doc_id BIGINT`` and ``text STRING``; most
operators also use ``doc_type INT``.  ``doc_id`` is unique per note.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

NOTE_COLUMNS = ("doc_id", "doc_type", "text")


def _dedupe_packed(df: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """One row per ``doc_id``; a single shuffle that every branch of a plan can reuse.

    Copies are dropped in two steps: within each input task before the
    shuffle (partial aggregation), then across tasks after it.  A note
    delivered millions of times therefore reaches its reducer at most
    once per input task, instead of funnelling every copy into one task.
    The non-key columns travel packed in one struct, so all branches of a
    query (pattern spans, term spans, the masking join...) read the same
    exchange -- Spark reuses it instead of shuffling the notes once per
    branch -- and their filters stay above the de-duplication.
    """
    rest = [c for c in df.columns if c != "doc_id"]
    # A note always has an id.  Stating it here also keeps every branch's
    # plan identical: joins on doc_id would otherwise push an inferred
    # not-null filter into some branches only and defeat exchange reuse.
    packed = df.where(F.col("doc_id").isNotNull()).select("doc_id", F.struct(*rest).alias("_note"))
    unique = packed.dropDuplicates(["doc_id"])
    if n_tasks:
        unique = unique.coalesce(int(n_tasks))  # joins tasks of the same shuffle
    return unique.select("doc_id", *[F.col(f"_note.`{c}`").alias(c) for c in rest])


def distinct_notes(note_events: DataFrame, *extra: str) -> DataFrame:
    """One row per ``row_id`` of a note export, as ``doc_id, doc_type, text`` (+ ``extra``).

    Rows sharing a ``row_id`` are exact re-deliveries, so any copy may be
    kept.  Only the needed columns enter the shuffle, and copies are
    dropped before and after it.  The result is
    hash-partitioned by ``doc_id``, so later per-note windows, aggregates
    and joins reuse that partitioning instead of shuffling again.
    """
    cols = [F.col("row_id").cast("bigint").alias("doc_id"),
            F.col("doc_type").cast("int").alias("doc_type"),
            F.col("text").cast("string").alias("text")]
    cols += [F.col(c) for c in extra]
    return _dedupe_packed(note_events.select(*cols))


def project_by_name(df: DataFrame, id_col: str = "row_id", text_col: str = "text",
                    type_col: str | None = None) -> DataFrame:
    """Bind id, type and text by column name and give them their types."""
    doc_type: Column = (F.col(type_col).cast("int") if type_col
                        else F.lit(None).cast("int"))
    return df.select(F.col(id_col).cast("bigint").alias("doc_id"),
                     doc_type.alias("doc_type"),
                     F.col(text_col).cast("string").alias("text"))


def project_by_position(df: DataFrame) -> DataFrame:
    """Bind the first three fields as id, type and text, whatever their names."""
    first, second, third = df.columns[:3]
    return df.select(F.col(first).cast("bigint").alias("doc_id"),
                     F.col(second).cast("int").alias("doc_type"),
                     F.col(third).cast("string").alias("text"))


def default_doc_type(df: DataFrame, doc_type: int = 1) -> DataFrame:
    """Give every note the same document type (for sources without one)."""
    return df.withColumn("doc_type", F.lit(doc_type).cast("int"))


def filter_text_not_null(df: DataFrame) -> DataFrame:
    """Drop notes with null text; empty text stays.  Pushed down to the scan."""
    return df.where(F.col("text").isNotNull())


def repartition_notes(df: DataFrame, n_tasks: int | None) -> DataFrame:
    """Spread notes over ``n_tasks`` tasks by ``doc_id`` before annotating.

    Hashing on the id (not round-robin) keeps the spread deterministic,
    so a lost task recomputes exactly the same notes.
    """
    if not n_tasks:
        return df
    return df.repartition(int(n_tasks), "doc_id")


def count_processed(df: DataFrame, name: str = "records") -> tuple[DataFrame, Observation]:
    """Count rows as they flow through the next action, without a second pass.

    Returns the frame to act on and an ``Observation`` whose ``get``
    yields ``{"n_records": count}`` once that action has run.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n_records")), obs


def annotatable(notes: DataFrame) -> DataFrame:
    """Notes whose text can yield annotations (not null, not empty)."""
    return notes.where(F.col("text").isNotNull() & (F.length("text") > 0))


def spread_distinct(notes: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Keep one copy of each note and spread the notes over at most ``n_tasks`` tasks by ``doc_id``.

    Copies are dropped with partial aggregation first, so a heavily
    repeated note never floods one task; the task count, when given, is
    applied to the de-duplicated notes.
    """
    return _dedupe_packed(notes, n_tasks)


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``, of rows whose copies are equal.

    The other columns travel as one struct, so that Spark drops copies within each task before
    the shuffle: a row that is repeated very often does not flood one task."""
    rest = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != key]).alias("_rest")
    return rows.select(key, rest).dropDuplicates([key]).select(*[key if c == key else f"_rest.`{c}`" for c in rows.columns])
