"""Name and place term lists: normalisation, rejects and label conflicts.

A term's normal form is its word tokens (runs of Unicode letters and
numbers), lower-cased and joined by one space, so case, spacing and
punctuation between words do not matter.  Labels are trimmed and
upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.functions.text import BLANK, TOKEN_PATTERN

REJECT_REASONS = ("no_token", "null_label")


def _classified(terms: DataFrame) -> DataFrame:
    toks = F.regexp_extract_all(F.coalesce(F.col("term"), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    norm = F.lower(F.array_join(toks, " "))
    reason = (F.when(F.size(toks) == 0, "no_token")
              .when(F.col("label").isNull(), "null_label"))
    return terms.select(
        F.col("term").cast("string").alias("term"), F.col("label").cast("string").alias("label"),
        F.col("list_name").cast("string").alias("list_name"),
        norm.alias("norm"), F.size(toks).cast("int").alias("n_tokens"),
        F.upper(F.trim("label", F.lit(BLANK))).alias("norm_label"), reason.alias("reason"))


def load_phi_terms(terms: DataFrame) -> DataFrame:
    """Distinct ``(term, label, n_tokens)`` in normal form."""
    return (_classified(terms).where(F.col("reason").isNull())
            .select(F.col("norm").alias("term"), F.col("norm_label").alias("label"), "n_tokens")
            .distinct())


def term_rejects(terms: DataFrame) -> DataFrame:
    """Every dropped input row, unchanged, with its reason."""
    return (_classified(terms).where(F.col("reason").isNotNull())
            .select("term", "label", "list_name", "reason"))


def term_label_conflicts(terms: DataFrame) -> DataFrame:
    """Normal-form terms given two or more labels, with their labels and source lists."""
    usable = _classified(terms).where(F.col("reason").isNull())
    return (usable.groupBy(F.col("norm").alias("term"))
            .agg(F.array_sort(F.collect_set("norm_label")).alias("labels"),
                 F.array_sort(F.collect_set("list_name")).alias("list_names"))
            .where(F.size("labels") > 1))


# DuckDB SQL over a ``phi_terms`` view: every row classified.
_CLASSIFIED_TERMS_SQL = r"""
SELECT term, label, list_name,
       lower(array_to_string(regexp_extract_all(coalesce(term, ''), '[\p{L}\p{N}]+'), ' ')) AS norm,
       len(regexp_extract_all(coalesce(term, ''), '[\p{L}\p{N}]+')) AS n_tokens,
       upper(trim(label, ' ' || chr(9) || chr(13) || chr(10))) AS norm_label,
       CASE WHEN len(regexp_extract_all(coalesce(term, ''), '[\p{L}\p{N}]+')) = 0 THEN 'no_token'
            WHEN label IS NULL THEN 'null_label' END AS reason
FROM phi_terms
"""

# DuckDB SQL: normalised terms (term, label, n_tokens).
USABLE_TERMS_SQL = f"""
SELECT DISTINCT norm AS term, norm_label AS label, CAST(n_tokens AS INTEGER) AS n_tokens
FROM ({_CLASSIFIED_TERMS_SQL}) WHERE reason IS NULL
"""

# DuckDB SQL: dropped term rows with their reason.
TERM_REJECTS_SQL = f"""
SELECT term, label, list_name, reason FROM ({_CLASSIFIED_TERMS_SQL}) WHERE reason IS NOT NULL
"""

# DuckDB SQL: normalised terms carrying two or more labels.
TERM_LABEL_CONFLICTS_SQL = f"""
SELECT norm AS term, list_sort(list_distinct(list(norm_label))) AS labels,
       list_sort(list_distinct(list(list_name))) AS list_names
FROM ({_CLASSIFIED_TERMS_SQL}) WHERE reason IS NULL
GROUP BY norm HAVING count(DISTINCT norm_label) > 1
"""
