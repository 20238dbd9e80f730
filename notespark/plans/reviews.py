"""Lists and measures that help people improve dictionaries, term lists and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notespark.operators.deid import MERGED_GROUPS_SQL, apply_groups
from notespark.operators.dictionary_spans import annotate_dictionary
from notespark.operators.merge import merge_phi_spans
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.placement import locate_in_tiles
from notespark.operators.regex_spans import annotate_regex
from notespark.operators.sections import segment_sections
from notespark.operators.sentences import SENTENCES_SQL, segment_sentences
from notespark.operators.tokens import TOKENS_SQL, tokenize_notes


def section_phi_density(notes: DataFrame, dictionary: DataFrame, groups: DataFrame) -> DataFrame:
    """Identifier groups per 1,000 characters for each section id and category of ``notes``.

    A group counts in the section where it begins.  Sections without any are included."""
    sections = segment_sections(notes, dictionary)
    placed = locate_in_tiles(groups.select("doc_id", "span_begin"), "span_begin",
                             sections.select("doc_id", F.col("span_begin").alias("tile_begin"), "section_id"),
                             "tile_begin", ["section_id"])
    sizes = sections.select("doc_id", "section_id", F.lit(0).alias("n"), (F.col("span_end") - F.col("span_begin")).alias("size"))
    both = sizes.unionByName(placed.select("doc_id", "section_id", F.lit(1).alias("n"), F.lit(0).alias("size")))
    # Reduced within each note first, so a large category is no hot key.
    per_note = both.groupBy("doc_id", "section_id").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
    return per_note.join(notes.select("doc_id", "category"), "doc_id").groupBy("section_id", "category").agg(
        F.sum("n").alias("n_groups"), F.sum("size").alias("n_chars")).withColumn(
        "groups_per_1000_chars", 1000 * F.col("n_groups") / F.col("n_chars"))


def sentence_heading_drift(notes: DataFrame, dictionary: DataFrame, longest: int = 40) -> DataFrame:
    """Sentences of at most ``longest`` characters that end in ':' inside a recognised section.

    They look like headings that the dictionary lacks.  The section's own heading is left out."""
    line = F.substring_index("span_text", "\n", 1)
    sections = segment_sections(notes, dictionary).select(
        "doc_id", "section_id", F.col("span_begin").alias("tile_begin"),
        (F.col("span_begin") + F.length(F.substring_index(line, ":", 1))).alias("heading_end"))
    short = segment_sentences(notes).where((F.length("span_text") <= longest) & F.col("span_text").endswith(":"))
    placed = locate_in_tiles(short, "span_begin", sections, "tile_begin", ["section_id", "heading_end"])
    return placed.where("section_id is not null and span_begin >= heading_end").join(
        notes.select("doc_id", "doc_type"), "doc_id").select(
        "doc_id", "seq", "doc_type", "section_id", "span_begin", "span_end", "span_text")


def term_list_impact(notes: DataFrame, rules: DataFrame, phi_terms: DataFrame, list_name: str) -> DataFrame:
    """Identifier groups that exist only without (``lost``) or only with (``gained``) the terms of a list."""
    by_pattern = annotate_regex(notes, rules)
    key = ["doc_id", "label", "span_begin", "span_end"]

    def groups(rows: DataFrame, change: str) -> DataFrame:
        found = merge_phi_spans(by_pattern.unionByName(annotate_dictionary(notes, load_phi_terms(rows))))
        return found.select(*key, "span_text", F.lit(change).alias("change"))

    both = groups(phi_terms.where(F.col("list_name") != list_name), "lost").unionByName(groups(phi_terms, "gained"))
    changed = both.groupBy(*key).agg(F.count("*").alias("n"), F.first("change").alias("change"), F.first("span_text").alias("span_text"))
    return changed.where("n = 1").select("doc_id", "change", "label", "span_begin", "span_end", "span_text")


def pseudonymize_notes(notes: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``notes`` (doc_id, subject_id, text) with every identifier replaced by ``[LABEL_code]``.

    The code depends on the secret ``key``, the patient, the label and the exact
    value: a value keeps its code within a patient, and patients share none."""
    owned = groups.join(notes.select("doc_id", "subject_id"), "doc_id")
    parts = F.to_json(F.struct(F.lit(key).alias("key"), "subject_id", "label", "span_text"))
    letters = F.translate(F.base64(F.unhex(F.sha2(parts, 256))), "+/=", "")
    coded = owned.withColumn("label", F.concat("label", F.lit("_"), F.substring(letters, 1, 12))).drop("subject_id")
    return apply_groups(notes.select("doc_id", "text"), coded).select("doc_id", "text", "n_redactions")


def copied_forward_sentences(notes: DataFrame) -> DataFrame:
    """Every sentence of ``notes`` (with subject_id, chart_date, chart_time) and where it was copied from.

    ``source_doc_id`` is the patient's first note with exactly the same sentence, or null
    where that is the sentence's own note: then it is new.  Notes follow by chart date, then
    chart time with missing ones first, then id.

    Only the first note of each sentence is looked up, so a sentence in very many notes
    costs one row for each of them."""
    order = F.struct("chart_date", F.col("chart_time").isNotNull().alias("timed"), "chart_time", "doc_id")
    placed = segment_sentences(notes).join(notes.select("doc_id", "subject_id", order.alias("place")), "doc_id")
    first = placed.groupBy("subject_id", "span_text").agg(F.min("place")["doc_id"].alias("first"))
    source = F.when(F.col("first") != F.col("doc_id"), F.col("first"))
    return placed.join(first, ["subject_id", "span_text"], "left").select(
        "doc_id", "seq", "span_begin", "span_end", "span_text", source.alias("source_doc_id"))


def unlisted_name_candidates(notes: DataFrame, groups: DataFrame, name_label: str = "NAME") -> DataFrame:
    """Words outside all identifier ``groups`` that are capitalised and never written in lower case.

    Many are names that the term lists lack, above all those with a high ``n_beside_name``:
    how often the word before or after belongs to a detected name.  ``notes`` has ``subject_id``.

    Words and groups of a note pass by once in order of position; a word lies in a group when
    one that began before the word's end reaches beyond its begin."""
    words = tokenize_notes(notes).select("doc_id", (F.col("span_end") - 1).alias("at"), F.lit(1).alias("turn"), "token", "span_begin")
    spans = groups.select("doc_id", F.col("span_begin").alias("at"), F.lit(0).alias("turn"), F.col("span_end").alias("reach"), "label")
    by_place = Window.partitionBy("doc_id").orderBy("at", "turn")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, 0)
    inside = lambda reach: F.coalesce(F.max(reach).over(so_far) > F.col("span_begin"), F.lit(False))
    swept = words.unionByName(spans, allowMissingColumns=True).select(
        "doc_id", "at", "turn", "token", inside(F.col("reach")).alias("hidden"),
        inside(F.when(F.col("label") == name_label, F.col("reach"))).alias("named")).where("turn = 1")
    near = lambda f: F.coalesce(f("named").over(by_place), F.lit(False))
    free = swept.withColumn("beside", near(F.lag) | near(F.lead)).where("not hidden").select(
        "doc_id", F.lower("token").alias("word"), "token", "beside", F.col("token").rlike(r"^[\p{Lu}\p{Lt}]").alias("capital"))
    # Reduced within notes and patients first, so neither a frequent word nor a large patient is a hot key.
    per_note = free.groupBy("doc_id", "word").agg(
        F.count_if("capital").alias("n"), F.count_if(F.col("capital") & F.col("beside")).alias("beside"),
        F.count_if(F.col("token") == F.col("word")).alias("small"))
    per_patient = per_note.join(notes.select("doc_id", "subject_id"), "doc_id").groupBy("subject_id", "word").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("notes"), F.sum("beside").alias("beside"), F.sum("small").alias("small"))
    return per_patient.groupBy("word").agg(
        F.sum("n").alias("n_occurrences"), F.sum("notes").alias("n_notes"), F.count_if(F.col("n") > 0).alias("n_subjects"),
        F.sum("beside").alias("n_beside_name"), F.sum("small").alias("small")).where("small = 0 and n_occurrences > 0").drop("small")


# DuckDB SQL over ``note_events``: sentences with the first earlier note of the patient that holds them.
COPIED_SENTENCES_SQL = f"""
WITH notes AS (SELECT DISTINCT row_id AS doc_id, subject_id, chart_date, chart_time FROM note_events),
placed AS (
  SELECT s.*, first_value(s.doc_id) OVER (PARTITION BY subject_id, span_text
                                          ORDER BY chart_date, chart_time NULLS FIRST, s.doc_id) AS source
  FROM ({SENTENCES_SQL}) s JOIN notes n ON s.doc_id = n.doc_id)
SELECT doc_id, seq, span_begin, span_end, span_text, CASE WHEN source <> doc_id THEN source END AS source_doc_id
FROM placed
"""

# DuckDB SQL over ``note_events``, ``phi_patterns`` and ``phi_terms``: capitalised words that no
# identifier covers and no note writes in lower case.
UNLISTED_NAMES_SQL = f"""
WITH grp AS MATERIALIZED ({MERGED_GROUPS_SQL}),
tok AS MATERIALIZED ({TOKENS_SQL}),
hit AS (
  SELECT t.doc_id, t.seq, bool_or(g.label = 'NAME') AS named
  FROM tok t JOIN grp g ON t.doc_id = g.doc_id AND g.span_begin < t.span_end AND t.span_begin < g.span_end
  GROUP BY t.doc_id, t.seq),
seen AS (
  SELECT t.doc_id, t.token, h.doc_id IS NULL AS free,
         coalesce(lag(h.named) OVER w, false) OR coalesce(lead(h.named) OVER w, false) AS beside
  FROM tok t LEFT JOIN hit h ON t.doc_id = h.doc_id AND t.seq = h.seq
  WINDOW w AS (PARTITION BY t.doc_id ORDER BY t.seq)),
words AS (SELECT *, lower(token) AS word, regexp_matches(token, '^[\\p{{Lu}}\\p{{Lt}}]') AS capital FROM seen WHERE free)
SELECT word, count(*) AS n_occurrences, count(DISTINCT w.doc_id) AS n_notes, count(DISTINCT subject_id) AS n_subjects,
       count(*) FILTER (WHERE beside) AS n_beside_name
FROM words w JOIN (SELECT DISTINCT row_id, subject_id FROM note_events) n ON w.doc_id = n.row_id
WHERE capital AND word NOT IN (SELECT token FROM words)
GROUP BY word
"""
