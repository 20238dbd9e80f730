"""Merging overlapping identifier spans into disjoint groups.

A note's spans are ordered by ``(span_begin, span_end DESC, label)``.  A
span opens a new group when it begins at or after the largest end of all
earlier spans; otherwise it joins the current group.  A group covers the
union of its spans and takes the label of its first span, so no detected
character survives a partial overlap.  Spans that only touch stay apart.

Both the group boundaries and the numbering come from running aggregates
over one per-note window; the group text is stitched from its spans'
texts, so the note itself is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_SCHEMA = ("doc_id BIGINT, seq INT, label STRING, span_begin INT, span_end INT, "
                "span_text STRING, n_spans INT")


def _stitch(pieces):
    """Text of a chain of overlapping spans sorted by begin."""
    first = pieces[0]
    init = F.struct(first["span_end"].alias("e"), first["span_text"].alias("t"))
    folded = F.aggregate(
        pieces, init,
        lambda acc, x: F.when(
            x["span_end"] > acc["e"],
            F.struct(x["span_end"].alias("e"),
                     F.concat(acc["t"], F.substr(x["span_text"], acc["e"] - x["span_begin"] + 1)).alias("t")))
        .otherwise(acc))
    return folded["t"]


def merge_phi_spans(spans: DataFrame) -> DataFrame:
    """Disjoint groups from ``doc_id, label, span_begin, span_end, span_text`` spans."""
    order = [F.col("span_begin"), F.col("span_end").desc(), F.col("label")]
    before = Window.partitionBy("doc_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    s = spans.select("doc_id", "label", "span_begin", "span_end", "span_text")
    s = s.withColumn("reach", F.max("span_end").over(before))
    s = s.withColumn("opens", (F.col("reach").isNull() | (F.col("span_begin") >= F.col("reach"))).cast("int"))
    s = s.withColumn("grp", F.sum("opens").over(upto))
    g = s.groupBy("doc_id", "grp").agg(
        F.min("span_begin").alias("span_begin"), F.max("span_end").alias("span_end"),
        F.min_by("label", F.struct("span_begin", (-F.col("span_end")).alias("neg_end"), "label")).alias("label"),
        F.count(F.lit(1)).cast("int").alias("n_spans"),
        F.array_sort(F.collect_list(F.struct("span_begin", "span_end", "span_text"))).alias("pieces"))
    return g.select("doc_id", (F.col("grp") - 1).cast("int").alias("seq"), "label",
                    "span_begin", "span_end", _stitch(F.col("pieces")).alias("span_text"), "n_spans")


# DuckDB SQL template: groups of the spans in CTE-ready SQL ``{spans}``
# (doc_id, label, span_begin, span_end), with text from ``note_events``.
MERGE_TEMPLATE_SQL = """
WITH spans AS MATERIALIZED ({spans}),
o AS (
  SELECT *, max(span_end) OVER (PARTITION BY doc_id ORDER BY span_begin, span_end DESC, label
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM spans),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR span_begin >= reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY doc_id ORDER BY span_begin, span_end DESC, label
                    ROWS UNBOUNDED PRECEDING) AS grp
  FROM o),
agg AS MATERIALIZED (
  SELECT doc_id, grp, min(span_begin) AS b, max(span_end) AS e,
         first(label ORDER BY span_begin, span_end DESC, label) AS label, count(*) AS n
  FROM g GROUP BY doc_id, grp),
notes AS MATERIALIZED (SELECT DISTINCT row_id AS doc_id, text FROM note_events
                       WHERE row_id IN (SELECT doc_id FROM agg))
SELECT CAST(a.doc_id AS BIGINT) AS doc_id, CAST(a.grp - 1 AS INTEGER) AS seq, a.label,
       CAST(a.b AS INTEGER) AS span_begin, CAST(a.e AS INTEGER) AS span_end,
       substr(n.text, a.b + 1, a.e - a.b) AS span_text, CAST(a.n AS INTEGER) AS n_spans
FROM agg a JOIN notes n ON a.doc_id = n.doc_id
"""
