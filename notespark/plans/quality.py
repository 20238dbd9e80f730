"""Measures of identifier detection against spans that people have reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notespark.operators.placement import locate_in_tiles

KEY = ["doc_id", "label", "span_begin", "span_end"]
COUNTS = ["n_reviewed", "n_exact", "n_covered", "n_missed", "n_detected", "n_spurious"]


def covered_runs(spans: DataFrame) -> DataFrame:
    """Stretches of text that ``spans`` cover without a gap: ``doc_id, run_begin, run_end``."""
    by_place = Window.partitionBy("doc_id").orderBy("span_begin", "span_end")
    reach = F.max("span_end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("span_begin") > reach), 1).otherwise(0)
    runs = spans.select("doc_id", "span_begin", "span_end", opens.alias("opens")).withColumn(
        "run", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc_id", "run").agg(F.min("span_begin").alias("run_begin"), F.max("span_end").alias("run_end")).drop("run")


def beside_runs(spans: DataFrame, others: DataFrame) -> DataFrame:
    """``spans`` with ``covered`` (wholly in a run of ``others``) and ``apart`` (no character in one).

    The last run that begins before a span ends decides both, as runs never touch."""
    placed = locate_in_tiles(spans.select(*KEY, (F.col("span_end") - 1).alias("last")), "last",
                             covered_runs(others), "run_begin", ["run_begin", "run_end"])
    covered = (F.col("run_begin") <= F.col("span_begin")) & (F.col("run_end") >= F.col("span_end"))
    return placed.select(*KEY, F.coalesce(covered, F.lit(False)).alias("covered"),
                         F.coalesce(F.col("run_end") <= F.col("span_begin"), F.lit(True)).alias("apart"))


def detection_quality(reviewed: DataFrame, detected: DataFrame) -> DataFrame:
    """How well ``detected`` spans agree with ``reviewed`` ones, one row for each label of either.

    Both have ``doc_id, label, span_begin, span_end``; spans may overlap and hold a character at
    least.  Of the reviewed spans, ``n_exact`` were detected with the same label and bounds, ``n_covered`` are masked
    whatever the label, and nothing of ``n_missed`` is.  ``n_spurious`` detected spans touch no reviewed one.
    ``recall`` is the covered share, null for a label without reviewed spans."""
    one = lambda flag: F.when(flag, 1).otherwise(0)
    same = detected.select(*KEY).distinct().withColumn("exact", F.lit(True))
    found = beside_runs(reviewed, detected).join(same, KEY, "left").select(
        "label", F.lit(1).alias("n_reviewed"), one(F.col("exact")).alias("n_exact"),
        one(F.col("covered")).alias("n_covered"), one(F.col("apart")).alias("n_missed"))
    extra = beside_runs(detected, reviewed).select("label", F.lit(1).alias("n_detected"), one(F.col("apart")).alias("n_spurious"))
    return found.unionByName(extra, allowMissingColumns=True).groupBy("label").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]).withColumn(
        "recall", F.when(F.col("n_reviewed") > 0, F.col("n_covered") / F.col("n_reviewed")))
