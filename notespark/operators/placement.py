"""Placing spans relative to other spans of the same note, by sweeping.

Relating two span sets of a note (which section holds a sentence, which
sentences an identifier group touches) is a range join.  Pairing every
span with every other span of its note would be quadratic in long notes,
so both sets are instead merged into one position-ordered stream per
note and a running ``last(..., ignorenulls)`` carries the latest span of
one set to the rows of the other.  The cost is one sort of the two sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _tagged(df: DataFrame, pos: str, kind: int, mine: list[str], other_type: str,
            mine_name: str, other_name: str) -> DataFrame:
    return df.select("doc_id", F.col(pos).alias("_pos"), F.lit(kind).alias("_kind"),
                     F.struct(*mine).alias(mine_name),
                     F.lit(None).cast(other_type).alias(other_name))


def _struct_type(df: DataFrame, cols: list[str]) -> str:
    return df.select(F.struct(*cols).alias("s")).schema["s"].dataType.simpleString()


def locate_in_tiles(points: DataFrame, pos: str, tiles: DataFrame, tile_begin: str,
                    tile_cols: list[str]) -> DataFrame:
    """Attach to each row of ``points`` the tile holding offset ``pos``.

    ``tiles`` are spans that tile each note (such as sections); the tile
    of a point is the one with the largest begin at or before ``pos``.
    Returns ``points`` with ``tile_cols`` of that tile added (null when
    none precedes the point).
    """
    pcols = [c for c in points.columns if c != "doc_id"]
    t = _tagged(tiles, tile_begin, 0, tile_cols, _struct_type(points, pcols), "_tile", "_pt")
    p = _tagged(points, pos, 1, pcols, _struct_type(tiles, tile_cols), "_pt", "_tile")
    w = Window.partitionBy("doc_id").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = t.unionByName(p).withColumn("_owner", F.last("_tile", ignorenulls=True).over(w))
    return swept.where(F.col("_kind") == 1).select(
        "doc_id", *[F.col(f"_pt.{c}").alias(c) for c in pcols],
        *[F.col(f"_owner.{c}").alias(c) for c in tile_cols])


def overlapping_seq_range(spans: DataFrame, segments: DataFrame) -> DataFrame:
    """For each span, the range of ordered, disjoint ``segments`` it overlaps.

    ``spans``: ``doc_id, span_begin, span_end`` plus payload columns;
    ``segments``: ``doc_id, seq, span_begin, span_end`` with begin and end
    increasing in ``seq``.  A span overlaps a segment when each begins
    before the other ends.  Adds ``lo`` (first segment whose end is after
    the span's begin) and ``hi`` (last segment whose begin is before the
    span's end); the span overlaps segments ``lo..hi`` when ``lo <= hi``.
    """
    pcols = [c for c in spans.columns if c != "doc_id"]
    pt = _struct_type(spans, pcols)
    seg = segments.select("doc_id", "seq", "span_begin", "span_end")
    # hi: segments keyed at their begin, spans at their end; a segment
    # beginning exactly at the span's end does not overlap, so spans sort first.
    a = seg.select("doc_id", F.col("span_begin").alias("_pos"), F.lit(1).alias("_kind"),
                   F.col("seq").alias("_seq"), F.lit(None).cast(pt).alias("_pt"))
    b = spans.select("doc_id", F.col("span_end").alias("_pos"), F.lit(0).alias("_kind"),
                     F.lit(None).cast("int").alias("_seq"), F.struct(*pcols).alias("_pt"))
    w = Window.partitionBy("doc_id").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    hi = a.unionByName(b).withColumn("hi", F.last("_seq", ignorenulls=True).over(w)) \
        .where(F.col("_pt").isNotNull()).select("doc_id", "_pt", "hi")
    # lo: segments keyed at their end, spans at their begin, swept from the
    # right; a segment ending exactly at the span's begin does not overlap.
    c = seg.select("doc_id", F.col("span_end").alias("_pos"), F.lit(0).alias("_kind"),
                   F.col("seq").alias("_seq"), F.lit(None).cast(pt).alias("_pt"),
                   F.lit(None).cast("int").alias("hi"))
    d = hi.select("doc_id", F.col("_pt.span_begin").alias("_pos"), F.lit(1).alias("_kind"),
                  F.lit(None).cast("int").alias("_seq"), "_pt", "hi")
    wr = Window.partitionBy("doc_id").orderBy(F.col("_pos").desc(), F.col("_kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    both = c.unionByName(d).withColumn("lo", F.last("_seq", ignorenulls=True).over(wr)) \
        .where(F.col("_pt").isNotNull())
    return both.select("doc_id", *[F.col(f"_pt.{c}").alias(c) for c in pcols], "lo", "hi")
