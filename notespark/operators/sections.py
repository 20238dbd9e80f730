"""Section segmentation.

A line (text up to an LF; a CR stays in its line) is a heading line when
its heading key -- the text before the first ':', trimmed of space, tab
and CR and lower-cased -- is a dictionary heading for the note's type.  A
section runs from the start of a heading line to the start of the next
one or the end of the text.  Text before the first heading line is a
section with a null id, so a note's sections always concatenate back to
its text.

The dictionary is folded into one map per document type and broadcast
(after a size check), so notes are never shuffled for the lookup.  The
work per note is one pass over its lines; sections are cut inside the
note's row and only then exploded, so the text is never copied per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notespark.functions.text import line_heading_key
from notespark.operators.section_dictionary import USABLE_HEADINGS_SQL, heading_maps
from notespark.sources.notes import annotatable

# Dictionaries up to this size are looked up inside each note's row, where a lookup
# reads the whole list of a type; larger ones are joined, at a cost that does not grow.
MAX_BROADCAST_HEADINGS = 2_000

HEADS_TYPE = "array<struct<b:int,id:int>>"
SECTION_SCHEMA = "doc_id BIGINT, seq INT, section_id INT, span_begin INT, span_end INT, span_text STRING"


def heading_starts(text: Column, headings: Column) -> Column:
    """Array of ``struct(b, id)``: start offset and section id of each heading line."""
    lines = F.split(text, "\n", -1)
    marks = F.transform(lines, lambda line: F.struct(
        F.length(line).alias("n"),
        F.try_element_at(headings, line_heading_key(line)).alias("id")))
    init = F.struct(F.lit(0).alias("pos"),
                    F.array().cast(HEADS_TYPE).alias("heads"))
    folded = F.aggregate(
        marks, init,
        lambda acc, m: F.struct(
            (acc["pos"] + m["n"] + 1).alias("pos"),
            F.when(m["id"].isNull(), acc["heads"])
            .otherwise(F.array_append(acc["heads"], F.struct(acc["pos"].alias("b"), m["id"].alias("id"))))
            .alias("heads")))
    return folded["heads"]


def section_bounds(heads: Column) -> Column:
    """Heading starts preceded by a null-id piece at 0 when text precedes the first heading."""
    lead_piece = F.when((F.size(heads) == 0) | (heads[0]["b"] > 0),
                        F.array(F.struct(F.lit(0).alias("b"), F.lit(None).cast("int").alias("id"))))
    return F.concat(F.coalesce(lead_piece, F.array().cast(HEADS_TYPE)), heads)


def cut_sections(text: Column, bounds: Column) -> Column:
    """``array<struct<section_id, span_begin, span_end, span_text>>`` from materialised bounds."""
    ends = F.concat(F.slice(F.transform(bounds, lambda x: x["b"]), 2, F.size(bounds)),
                    F.array(F.length(text)))
    return F.zip_with(bounds, ends, lambda x, e: F.struct(
        x["id"].alias("section_id"), x["b"].alias("span_begin"), e.alias("span_end"),
        F.substring(text, x["b"] + 1, e - x["b"]).alias("span_text")))


def _heads_by_broadcast(src: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Heading starts found in-row, with the per-type maps shipped to every task."""
    joined = src.join(F.broadcast(heading_maps(dictionary)), on="doc_type", how="left")
    heads = F.when(F.col("headings").isNull(), F.array().cast(HEADS_TYPE)) \
        .otherwise(heading_starts(F.col("text"), F.col("headings")))
    return joined.select("doc_id", "text", heads.alias("heads"))


def _heads_by_join(src: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Heading starts for dictionaries too large to ship: lines are joined to it."""
    lines = src.select("doc_id", "doc_type",
                       F.posexplode(F.split("text", "\n", -1)).alias("i", "line"))
    w = Window.partitionBy("doc_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.select("doc_id", "doc_type",
                         (F.sum(F.length("line") + 1).over(w) - F.length("line") - 1).alias("b"),
                         line_heading_key(F.col("line")).alias("heading"))
    found = (lines.where(F.col("heading") != "")
             .join(dictionary.select("doc_type", "heading", "section_id"), ["doc_type", "heading"])
             .groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("b").cast("int").alias("b"),
                                                       F.col("section_id").alias("id"))))
                  .alias("heads")))
    return (src.join(found, "doc_id", "left")
            .select("doc_id", "text", F.coalesce("heads", F.array().cast(HEADS_TYPE)).alias("heads")))


def segment_sections(notes: DataFrame, dictionary: DataFrame,
                     max_broadcast_headings: int = MAX_BROADCAST_HEADINGS) -> DataFrame:
    """Cut every note into sections.

    ``notes``: ``doc_id, doc_type, text``; ``dictionary``: usable rows as
    produced by ``load_section_dictionary``.  Returns one row per section
    with the columns of ``SECTION_SCHEMA``; null or empty text gives none.
    Dictionaries within ``max_broadcast_headings`` rows are broadcast;
    larger ones are joined to the notes' lines with a shuffle.
    """
    src = annotatable(notes).select("doc_id", "doc_type", "text")
    if dictionary.count() <= max_broadcast_headings:
        with_heads = _heads_by_broadcast(src, dictionary)
    else:
        with_heads = _heads_by_join(src, dictionary)
    text = F.col("text")
    bounded = with_heads.select("doc_id", "text", section_bounds(F.col("heads")).alias("bounds"))
    arr = bounded.select("doc_id", cut_sections(text, F.col("bounds")).alias("s"))
    # Every note here has a section, so the outer form keeps the same rows.  The plain
    # one adds a not-empty filter that repeats the whole heading search.
    return arr.select("doc_id", F.posexplode_outer("s").alias("seq", "x")).select(
        "doc_id", F.col("seq").cast("int").alias("seq"),
        F.col("x.section_id").alias("section_id"), F.col("x.span_begin").alias("span_begin"),
        F.col("x.span_end").alias("span_end"), F.col("x.span_text").alias("span_text"))


# DuckDB SQL over ``note_events`` and ``section_refs`` views: sections of
# every distinct note.  DuckDB has no look-ahead regex, so lines are
# unnested with their start offsets, joined to the heading map, and each
# section ends where the next begins.
_SECTIONS_TEMPLATE = """
WITH dict AS ({dictionary}),
notes AS (SELECT DISTINCT row_id AS doc_id, doc_type, text FROM note_events
          WHERE text IS NOT NULL AND length(text) > 0),
lines AS (
  SELECT doc_id, doc_type, i, line,
         sum(length(line) + 1) OVER (PARTITION BY doc_id ORDER BY i ROWS UNBOUNDED PRECEDING)
           - length(line) - 1 AS b
  FROM (SELECT doc_id, doc_type, unnest(range(len(string_split(text, chr(10))))) AS i,
               unnest(string_split(text, chr(10))) AS line FROM notes)),
heads AS (
  SELECT l.doc_id, CAST(l.b AS INTEGER) AS b, d.section_id
  FROM lines l JOIN dict d
    ON l.doc_type = d.doc_type
   AND lower(trim(split_part(l.line, ':', 1), ' ' || chr(9) || chr(13))) = d.heading),
starts AS (
  SELECT doc_id, b, section_id FROM heads
  UNION ALL
  SELECT n.doc_id, 0, CAST(NULL AS INTEGER) FROM notes n
  WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.doc_id = n.doc_id AND h.b = 0)),
cut AS (
  SELECT s.doc_id, s.section_id, s.b AS span_begin,
         coalesce(lead(s.b) OVER (PARTITION BY s.doc_id ORDER BY s.b), length(n.text)) AS span_end,
         row_number() OVER (PARTITION BY s.doc_id ORDER BY s.b) - 1 AS seq, n.text
  FROM starts s JOIN notes n USING (doc_id))
SELECT CAST(doc_id AS BIGINT) AS doc_id, CAST(seq AS INTEGER) AS seq, section_id,
       CAST(span_begin AS INTEGER) AS span_begin, CAST(span_end AS INTEGER) AS span_end,
       substr(text, span_begin + 1, span_end - span_begin) AS span_text
FROM cut
"""
SECTIONS_SQL = _SECTIONS_TEMPLATE.format(dictionary=USABLE_HEADINGS_SQL)
