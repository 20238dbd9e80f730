"""Name and place spans found by term lists.

A match is a run of consecutive tokens whose lower-cased forms, joined by
one space, equal a normal-form term, whatever separates them in the text.
Nested and overlapping matches are all reported.

A term goes on from one word to the next only where the text holds the same
two words in a row.  Tokens therefore form chains along the terms' word
pairs, and most tokens are in none.  Only chains are cut into candidate
runs: from each token that begins a term, one run for each length that such
terms have.  The work follows the terms that the text really begins, not the
length of the longest term.  The exact text of a run is rebuilt from its tokens
and the separators between them, so the note is never re-read.

Terms of up to ``MAX_LISTED_WORDS`` words in all are looked up inside the note's row, so that only
tokens that occur in a term become rows.  Up to ``MAX_BROADCAST_WORDS``, the words are sent to
every task, so that only such tokens leave the task that found them.  Longer lists are joined
as Spark decides by their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notespark.functions.joins import broadcast_if
from notespark.operators.phi_terms import USABLE_TERMS_SQL
from notespark.operators.tokens import TOKENS_SQL, listed_token_rows, token_rows

DICTIONARY_LAYER = "dictionary"
MAX_LISTED_WORDS = 10_000
MAX_BROADCAST_WORDS = 200_000


def term_prefixes(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(low, lengths)``: each word of a term with the lengths of the terms that it begins, and
    ``(low, next, goes_on)``: every two words that follow each other in a term."""
    words = terms.select(F.split("term", " ").alias("w"))
    known = words.select(F.posexplode("w").alias("i", "low"), F.size("w").alias("n")).groupBy("low").agg(
        F.collect_set(F.when(F.col("i") == 0, F.col("n"))).alias("lengths"))
    pairs = words.where(F.size("w") > 1).select(F.explode(F.zip_with(
        F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1),
        lambda a, b: F.struct(a.alias("low"), b.alias("next")))).alias("p"))
    return known, pairs.select("p.*").distinct().withColumn("goes_on", F.lit(True))


def term_match_rows(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """Every match: ``doc_id, term, label, span_begin, span_end, span_text``.

    ``terms`` are the normal-form rows of ``load_phi_terms``.
    """
    n_words = terms.agg(F.sum(F.size(F.split("term", " ")))).first()[0] or 0
    known, pairs, listed = (broadcast_if(side, n_words, MAX_BROADCAST_WORDS)[0]
                            for side in (*term_prefixes(terms), terms.select("term", "label")))
    in_order = Window.partitionBy("doc_id").orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    if n_words <= MAX_LISTED_WORDS:
        found = listed_token_rows(notes, [r.low for r in known.select("low").collect()])
    else:
        found = token_rows(notes)
    toks = found.withColumn("low", F.lower("token")).join(known, "low")
    toks = toks.withColumn("next", F.when(F.lead("seq").over(in_order) == F.col("seq") + 1, F.lead("low").over(in_order)))
    toks = toks.join(pairs, ["low", "next"], "left")
    toks = toks.withColumn("follows", (F.lag("seq").over(in_order) == F.col("seq") - 1) & F.lag("goes_on").over(in_order))
    toks = toks.withColumn("chain", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(so_far))
    chains = toks.where("follows or size(lengths) > 0").groupBy("doc_id", "chain").agg(F.array_sort(F.collect_list(
        F.struct("seq", "low", "token", "gap", "span_begin", "span_end", "lengths"))).alias("toks"))

    # From each token as far as its longest term reaches, then one run for each length.
    reach = F.transform("toks", lambda t, i: F.slice("toks", i + 1, F.coalesce(F.array_max(t["lengths"]), F.lit(0))))
    starts = chains.select("doc_id", F.explode(reach).alias("w"))
    lengths = F.filter(F.try_element_at("w", F.lit(1))["lengths"], lambda k: k <= F.size("w"))
    runs = starts.select("doc_id", "w", F.explode(lengths).alias("k")).select("doc_id", F.slice("w", F.lit(1), F.col("k")).alias("w"))
    later = F.transform(F.slice("w", F.lit(2), F.size("w")), lambda t: F.concat(t["gap"], t["token"]))
    found = runs.select("doc_id", F.array_join(F.col("w.low"), " ").alias("term"), F.col("w")[0]["span_begin"].alias("span_begin"),
                        F.element_at("w", -1)["span_end"].alias("span_end"),
                        F.concat(F.col("w")[0]["token"], F.array_join(later, "")).alias("span_text"))
    return found.join(listed, "term").select(
        "doc_id", "term", "label", "span_begin", "span_end", "span_text")


def annotate_dictionary(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """Term spans, one row per distinct ``(doc_id, label, span_begin, span_end)``.

    Normal-form terms are distinct per label, so a span can match at most
    one term per label and no de-duplication is needed.
    """
    return term_match_rows(notes, terms).select(
        "doc_id", F.lit(DICTIONARY_LAYER).alias("layer"), "label", "span_begin", "span_end", "span_text")


# DuckDB SQL over ``note_events`` and ``phi_terms`` views: term spans.
# Runs of up to ORACLE_MAX_RUN tokens are built with ``lead``; the check
# holds for term lists whose longest term is within that length.
ORACLE_MAX_RUN = 8


def _dictionary_spans_sql(max_run: int) -> str:
    leads = ",\n         ".join(
        f"lead(lower(token), {j}) OVER w AS l{j}, lead(span_end, {j}) OVER w AS e{j}"
        for j in range(max_run))
    runs = "\n  UNION ALL\n  ".join(
        f"SELECT doc_id, span_begin AS b, e{k - 1} AS e, "
        f"concat_ws(' ', {', '.join(f'l{j}' for j in range(k))}) AS key "
        f"FROM la WHERE e{k - 1} IS NOT NULL"
        for k in range(1, max_run + 1))
    return f"""
WITH terms AS ({USABLE_TERMS_SQL}),
toks AS ({TOKENS_SQL}),
la AS (
  SELECT doc_id, span_begin,
         {leads}
  FROM toks WINDOW w AS (PARTITION BY doc_id ORDER BY seq)),
runs AS (
  {runs}),
hits AS MATERIALIZED (
  SELECT DISTINCT c.doc_id, t.label, c.b, c.e FROM runs c JOIN terms t ON c.key = t.term),
notes AS MATERIALIZED (
  SELECT DISTINCT row_id AS doc_id, text FROM note_events
  WHERE row_id IN (SELECT doc_id FROM hits))
SELECT CAST(h.doc_id AS BIGINT) AS doc_id, 'dictionary' AS layer, h.label,
       CAST(h.b AS INTEGER) AS span_begin, CAST(h.e AS INTEGER) AS span_end,
       substr(n.text, h.b + 1, h.e - h.b) AS span_text
FROM hits h JOIN notes n ON n.doc_id = h.doc_id
"""


DICTIONARY_SPANS_SQL = _dictionary_spans_sql(ORACLE_MAX_RUN)
