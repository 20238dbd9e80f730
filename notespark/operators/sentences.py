"""Sentence segmentation with a fixed punctuation and line-break rule.

The text is tiled left to right into pieces: each is the shortest prefix
of the rest that ends in '.', '!' or '?' followed by a run of blanks, in
an LF, or at the end of the text.  Pieces are trimmed of space, tab, CR
and LF; empty ones are dropped and the rest numbered from 0.  An
abbreviation such as "Dr. " therefore ends a sentence, by design.

Offsets are running sums of piece lengths, taken inside the note's row;
sentences are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.functions.text import BLANK, SENTENCE_PIECE_PATTERN, lstrip_len, rstrip_len, running_sums
from notespark.sources.notes import annotatable

SENTENCE_SCHEMA = "doc_id BIGINT, seq INT, span_begin INT, span_end INT, span_text STRING"


def segment_sentences(notes: DataFrame) -> DataFrame:
    """One row per sentence: ``doc_id, seq, span_begin, span_end, span_text``."""
    pieces = annotatable(notes).select("doc_id", F.regexp_extract_all("text", F.lit(SENTENCE_PIECE_PATTERN), 0).alias("pieces"))
    placed = pieces.select("doc_id", F.zip_with("pieces", running_sums(F.col("pieces"), F.length), lambda piece, end: F.struct(
        (end - F.length(piece) + lstrip_len(piece)).alias("span_begin"),
        (end - F.length(piece) + rstrip_len(piece)).alias("span_end"),
        F.trim(piece, F.lit(BLANK)).alias("span_text"))).alias("pieces"))
    kept = placed.select("doc_id", F.filter("pieces", lambda piece: piece["span_text"] != "").alias("kept"))
    # The outer form avoids a not-empty filter that repeats the search for pieces.
    return kept.select("doc_id", F.posexplode_outer("kept").alias("seq", "s")).where("seq is not null").select(
        "doc_id", F.col("seq").cast("int").alias("seq"), "s.span_begin", "s.span_end", "s.span_text")


# DuckDB SQL over a ``note_events`` view: sentences of every distinct note.
SENTENCES_SQL = r"""
WITH notes AS (SELECT DISTINCT row_id AS doc_id, text FROM note_events
               WHERE text IS NOT NULL AND length(text) > 0),
pieces AS (
  SELECT doc_id, unnest(range(len(p))) AS i, unnest(p) AS piece
  FROM (SELECT doc_id, regexp_extract_all(text, '(?s).*?(?:[.!?][ \t\r\n]+|\n|\z)') AS p FROM notes)),
placed AS (
  SELECT doc_id, i, piece,
         sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY i ROWS UNBOUNDED PRECEDING)
           - length(piece) AS start
  FROM pieces),
trimmed AS (
  SELECT doc_id, i,
         start + length(piece) - length(ltrim(piece, ' ' || chr(9) || chr(13) || chr(10))) AS span_begin,
         start + length(rtrim(piece, ' ' || chr(9) || chr(13) || chr(10))) AS span_end,
         trim(piece, ' ' || chr(9) || chr(13) || chr(10)) AS span_text
  FROM placed)
SELECT CAST(doc_id AS BIGINT) AS doc_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY i) - 1 AS INTEGER) AS seq,
       CAST(span_begin AS INTEGER) AS span_begin, CAST(span_end AS INTEGER) AS span_end, span_text
FROM trimmed WHERE span_text <> ''
"""
