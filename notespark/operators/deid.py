"""De-identification: detection, merging and masking.

Every merged span group of a note is replaced by ``[LABEL]``; all other
characters are kept unchanged and in order.  Every note comes out once:
null text stays null and empty text stays empty, both with 0 redactions.

The masked text is assembled in one pass as the concatenation of the
text before each group plus the group's bracketed label, followed by the
tail, so the cost is linear in the note length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notespark.functions.text import cut_blocks, text_blocks
from notespark.operators.dictionary_spans import annotate_dictionary
from notespark.operators.merge import merge_phi_spans
from notespark.operators.regex_spans import annotate_regex

REDACTED_SCHEMA = "doc_id BIGINT, text STRING, n_redactions INT"


def detect_phi(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Pattern and dictionary spans of every note, in one span schema."""
    return annotate_regex(notes, rules).unionByName(annotate_dictionary(notes, terms))


def phi_groups(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Merged identifier groups of every note (see ``merge_phi_spans``)."""
    return merge_phi_spans(detect_phi(notes, rules, terms))


def mask_text(text: Column, blocks: Column, groups: Column) -> Column:
    """Replace each ``struct(span_begin, span_end, shown)`` of sorted ``groups`` by ``shown``.

    ``blocks`` is the materialised ``text_blocks`` of ``text``."""
    def prev_end(i):
        return F.when(i == 0, F.lit(0)).otherwise(groups[i - 1]["span_end"])
    pieces = F.transform(groups, lambda g, i: F.concat(
        cut_blocks(blocks, prev_end(i), g["span_begin"]), g["shown"]))
    last = F.coalesce(F.try_element_at(groups, F.lit(-1))["span_end"], F.lit(0))
    return F.when(F.size(groups) == 0, text).otherwise(
        F.concat(F.array_join(pieces, ""), cut_blocks(blocks, last, F.length(text))))


def bracketed_label() -> Column:
    return F.concat(F.lit("["), "label", F.lit("]"))


def apply_groups(notes: DataFrame, groups: DataFrame, key: str = "doc_id", shown: Column | None = None,
                 counts: dict[str, Column] | None = None) -> DataFrame:
    """Mask every note of ``notes`` with its groups; keeps the notes' other columns.

    ``shown``, an expression over ``groups``, is the text that replaces a group, by default
    its label in brackets.  ``counts`` adds columns that count groups of a note."""
    counts = counts or {}
    shown = bracketed_label() if shown is None else shown
    per_note = groups.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("span_begin", "span_end", shown.alias("shown")))).alias("groups"),
        *[count.alias(name) for name, count in counts.items()])
    joined = notes.join(per_note.hint("shuffle_hash"), key, "left")
    empty = F.array().cast("array<struct<span_begin:int,span_end:int,shown:string>>")
    joined = joined.withColumns({"groups": F.coalesce(F.col("groups"), empty), **{n: F.coalesce(n, F.lit(0)) for n in counts}})
    joined = joined.withColumn("blocks", F.when(F.size("groups") > 0, text_blocks(F.col("text"))))
    return joined.withColumn("n_redactions", F.size("groups").cast("int")) \
        .withColumn("text", mask_text(F.col("text"), F.col("blocks"), F.col("groups"))).drop("groups", "blocks")


def deidentify(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per note: ``doc_id, text, n_redactions`` with identifiers masked."""
    groups = phi_groups(notes, rules, terms)
    return apply_groups(notes.select("doc_id", "text"), groups).select("doc_id", "text", "n_redactions")


def _phi_spans_sql() -> str:
    from notespark.operators.dictionary_spans import DICTIONARY_SPANS_SQL
    from notespark.operators.regex_spans import REGEX_SPANS_SQL
    return (f"SELECT doc_id, label, span_begin, span_end FROM ({REGEX_SPANS_SQL}) "
            f"UNION ALL SELECT doc_id, label, span_begin, span_end FROM ({DICTIONARY_SPANS_SQL})")


def _merged_groups_sql() -> str:
    from notespark.operators.merge import MERGE_TEMPLATE_SQL
    return MERGE_TEMPLATE_SQL.format(spans=_phi_spans_sql())


# DuckDB SQL over ``note_events``, ``phi_patterns`` and ``phi_terms`` views:
# merged identifier groups of every distinct note.
MERGED_GROUPS_SQL = _merged_groups_sql()

# DuckDB SQL template: mask notes ``{notes}`` (doc_id, text) with groups ``{groups}``.
MASK_TEMPLATE_SQL = """
WITH grp AS MATERIALIZED ({groups}),
notes AS MATERIALIZED ({notes}),
p AS (
  SELECT g.doc_id, g.seq, g.label, g.span_begin, g.span_end, n.text,
         coalesce(lag(g.span_end) OVER (PARTITION BY g.doc_id ORDER BY g.seq), 0) AS prev
  FROM grp g JOIN notes n ON g.doc_id = n.doc_id),
m AS (
  SELECT doc_id,
         string_agg(substr(text, prev + 1, span_begin - prev) || '[' || label || ']', '' ORDER BY seq)
           || substr(any_value(text), max(span_end) + 1) AS masked,
         count(*) AS n
  FROM p GROUP BY doc_id)
SELECT n.doc_id, CASE WHEN m.doc_id IS NULL THEN n.text ELSE m.masked END AS text,
       CAST(coalesce(m.n, 0) AS INTEGER) AS n_redactions
FROM notes n LEFT JOIN m ON n.doc_id = m.doc_id
"""

# DuckDB SQL: every distinct note with its identifiers masked.
DEIDENTIFIED_NOTES_SQL = MASK_TEMPLATE_SQL.format(
    groups=MERGED_GROUPS_SQL,
    notes="SELECT DISTINCT CAST(row_id AS BIGINT) AS doc_id, text FROM note_events")
