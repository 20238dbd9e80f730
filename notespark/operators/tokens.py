"""Word tokens with code-point offsets.

A token is a maximal run of Unicode letters and numbers (categories L and
N).  Tokens and the separators between them come from one pattern; end
offsets are running sums of separator and token lengths.  They are taken
inside the note's row, so tokens are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.functions.text import TOKEN_PATTERN, bound, joined_length, running_sums
from notespark.sources.notes import annotatable

# Tokens whose texts are measured at once where only some tokens need their offsets.
TOKENS_AT_ONCE = 64
TOKEN_SCHEMA = "doc_id BIGINT, seq INT, span_begin INT, span_end INT, token STRING"


def token_rows(notes: DataFrame) -> DataFrame:
    """Tokens with the separator text before each one (``gap``).

    Columns: ``doc_id, seq, span_begin, span_end, token, gap``.  The gaps
    let callers rebuild the exact text of a run of tokens without going
    back to the note.
    """
    toks = F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    gaps = F.split("text", TOKEN_PATTERN, -1)
    raw = annotatable(notes).select("doc_id", toks.alias("toks"), gaps.alias("gaps"))
    arr = raw.select("doc_id", F.arrays_zip(
        F.col("toks").alias("token"), F.slice("gaps", 1, F.size("toks")).alias("gap")).alias("z"))
    ends = running_sums(F.col("z"), lambda t: F.length(t["gap"]) + F.length(t["token"]))
    placed = arr.select("doc_id", F.arrays_zip("z", ends.alias("end")).alias("z"))
    # The outer form avoids a not-empty filter that repeats the token search; notes
    # without a token give one row without a position, which goes below.
    return placed.select("doc_id", F.posexplode_outer("z").alias("seq", "t")).where("seq is not null").select(
        "doc_id", F.col("seq").cast("int").alias("seq"), (F.col("t.end") - F.length("t.z.token")).alias("span_begin"),
        F.col("t.end").alias("span_end"), "t.z.token", "t.z.gap")


def listed_token_rows(notes: DataFrame, words: list[str]) -> DataFrame:
    """The rows of ``token_rows`` whose lower-cased token is one of ``words``.

    The other tokens get no row and no offsets, and notes without such a word are not searched
    for separators."""
    n = F.lit(TOKENS_AT_ONCE)
    toks = annotatable(notes).select("doc_id", "text", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0).alias("toks"))
    listed = F.filter(F.transform("toks", lambda t, i: F.when(F.lower(t).isin(words), i)), lambda i: i.isNotNull())
    found = toks.select("doc_id", "text", "toks", listed.alias("found"))
    found = found.select("doc_id", "toks", "found", F.when(F.size("found") > 0, F.split("text", TOKEN_PATTERN, -1)).alias("gaps"))
    length = lambda first, count: joined_length(F.slice("toks", first + 1, count)) + joined_length(F.slice("gaps", first + 1, count))
    firsts = F.when(F.size("found") > 0, F.sequence(F.lit(0), F.size("toks"), n))
    # Bound, so that the sums are not taken again for every token found.
    placed = bound(running_sums(firsts, lambda first: length(first, n)), lambda ends: F.transform("found", lambda i: F.struct(
        i.alias("seq"), (F.coalesce(F.get(ends, F.floor(i / n).cast("int") - 1), F.lit(0)) + length(i - i % n, i % n + 1)).alias("end"),
        F.get("toks", i).alias("token"), F.get("gaps", i).alias("gap"))))
    return found.select("doc_id", F.explode_outer(placed).alias("t")).where("t is not null").select(
        "doc_id", "t.seq", (F.col("t.end") - F.length("t.token")).alias("span_begin"), F.col("t.end").alias("span_end"), "t.token", "t.gap")


def tokenize_notes(notes: DataFrame) -> DataFrame:
    """One row per token: ``doc_id, seq, span_begin, span_end, token``."""
    return token_rows(notes).drop("gap")


# DuckDB SQL over a ``note_events`` view: word tokens of every distinct note.
TOKENS_SQL = r"""
WITH notes AS (SELECT DISTINCT row_id AS doc_id, text FROM note_events
               WHERE text IS NOT NULL AND length(text) > 0),
parts AS (
  SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{N}]+') AS toks,
         string_split_regex(text, '[\p{L}\p{N}]+') AS gaps FROM notes),
rows AS (
  SELECT doc_id, unnest(range(len(toks))) AS seq, unnest(toks) AS token,
         unnest(gaps[1:len(toks)]) AS gap FROM parts)
SELECT CAST(doc_id AS BIGINT) AS doc_id, CAST(seq AS INTEGER) AS seq,
       CAST(sum(length(gap) + length(token)) OVER w - length(token) AS INTEGER) AS span_begin,
       CAST(sum(length(gap) + length(token)) OVER w AS INTEGER) AS span_end, token
FROM rows
WINDOW w AS (PARTITION BY doc_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""
