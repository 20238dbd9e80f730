"""Section dictionary: validation, normalisation and per-type heading maps.

Input rows are ``(section_id, doc_type, heading)``.  A heading is
normalised by trimming space, tab, CR and LF and lower-casing it.  A row
is unusable when a field is null, the normalised heading is empty or
holds ':', CR or LF, or its ``(doc_type, heading)`` carries two or more
different ids.  Unusable rows are quarantined with their first reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notespark.functions.text import normalise_key

REJECT_REASONS = ("null_field", "empty_heading", "bad_character", "conflicting_id")


def _classified(refs: DataFrame) -> DataFrame:
    norm = normalise_key("heading")
    reason = (F.when(F.col("section_id").isNull() | F.col("doc_type").isNull()
                     | F.col("heading").isNull(), "null_field")
              .when(norm == "", "empty_heading")
              .when(norm.contains(":") | norm.contains("\r") | norm.contains("\n"), "bad_character"))
    df = refs.select(F.col("section_id").cast("int").alias("section_id"),
                     F.col("doc_type").cast("int").alias("doc_type"),
                     F.col("heading").cast("string").alias("heading"),
                     norm.alias("norm"), reason.alias("reason"))
    # Ids given to the same (doc_type, heading) among rows that passed so far.
    w = Window.partitionBy("doc_type", "norm")
    ids = F.collect_set(F.when(F.col("reason").isNull(), F.col("section_id"))).over(w)
    return df.withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.size(ids) > 1), "conflicting_id")
        .otherwise(F.col("reason")))


def load_section_dictionary(refs: DataFrame) -> DataFrame:
    """Usable ``(section_id, doc_type, heading)`` rows, one per ``(doc_type, heading)``."""
    return (_classified(refs).where(F.col("reason").isNull())
            .select("section_id", "doc_type", F.col("norm").alias("heading"))
            .distinct())


def section_dictionary_rejects(refs: DataFrame) -> DataFrame:
    """Every unusable input row, unchanged, with the first reason that applies."""
    return (_classified(refs).where(F.col("reason").isNotNull())
            .select("section_id", "doc_type", "heading", "reason"))


def heading_maps(dictionary: DataFrame) -> DataFrame:
    """One row per document type: ``doc_type, headings MAP<STRING, INT>``."""
    return (dictionary.groupBy("doc_type")
            .agg(F.map_from_entries(F.collect_list(F.struct("heading", "section_id")))
                 .alias("headings")))


def dictionary_types(dictionary: DataFrame) -> DataFrame:
    """Document types that have at least one usable heading."""
    return dictionary.select("doc_type").distinct()


# DuckDB SQL over a ``section_refs`` view: every row with its first reject
# reason (null when usable) and its normalised heading.
_CLASSIFIED_REFS_SQL = """
WITH c AS (
  SELECT section_id, doc_type, heading,
         lower(trim(heading, ' ' || chr(9) || chr(13) || chr(10))) AS norm,
         CASE WHEN section_id IS NULL OR doc_type IS NULL OR heading IS NULL THEN 'null_field'
              WHEN lower(trim(heading, ' ' || chr(9) || chr(13) || chr(10))) = '' THEN 'empty_heading'
              WHEN contains(lower(trim(heading, ' ' || chr(9) || chr(13) || chr(10))), ':')
                OR contains(lower(trim(heading, ' ' || chr(9) || chr(13) || chr(10))), chr(13))
                OR contains(lower(trim(heading, ' ' || chr(9) || chr(13) || chr(10))), chr(10))
              THEN 'bad_character' END AS reason
  FROM section_refs),
k AS (SELECT doc_type, norm FROM c WHERE reason IS NULL
      GROUP BY doc_type, norm HAVING count(DISTINCT section_id) > 1)
SELECT c.section_id, c.doc_type, c.heading, c.norm,
       CASE WHEN c.reason IS NULL AND k.norm IS NOT NULL THEN 'conflicting_id' ELSE c.reason END AS reason
FROM c LEFT JOIN k ON c.doc_type = k.doc_type AND c.norm = k.norm
"""

# DuckDB SQL: the usable heading map (section_id, doc_type, heading).
USABLE_HEADINGS_SQL = f"""
SELECT DISTINCT section_id, doc_type, norm AS heading
FROM ({_CLASSIFIED_REFS_SQL}) WHERE reason IS NULL
"""

# DuckDB SQL: every unusable dictionary row with its first reason.
DICTIONARY_REJECTS_SQL = f"""
SELECT section_id, doc_type, heading, reason
FROM ({_CLASSIFIED_REFS_SQL}) WHERE reason IS NOT NULL
"""
