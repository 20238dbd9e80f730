"""Reports over notes and their annotations.

Pattern used throughout: annotations are first reduced per note (they are
already partitioned by ``doc_id``, so this needs no shuffle), then joined
to the note's attributes, then aggregated by the report key with Spark's
partial (map-side) aggregation.  Only small per-note rows cross the
network, and a report key held by a large share of the notes (one patient
or category) is pre-aggregated in every task before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.functions.joins import bounded_broadcast
from notespark.functions.text import BLANK, LINE_BLANK
from notespark.operators.deid import apply_groups, phi_groups
from notespark.operators.dictionary_spans import term_match_rows
from notespark.operators.placement import locate_in_tiles
from notespark.operators.regex_spans import MAX_RULES_PER_PASS, collect_rules
from notespark.operators.section_dictionary import dictionary_types
from notespark.operators.sections import segment_sections
from notespark.operators.sentences import segment_sentences
from notespark.sources.notes import annotatable


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def note_length_profile(note_events: DataFrame) -> DataFrame:
    """Per category: input rows, distinct notes, null and empty texts, sizes.

    Copies of a note are identical, so de-duplicating the narrow
    ``(row_id, category, length, is-null)`` rows is exact and the text
    itself never enters the shuffle.
    """
    narrow = note_events.select("row_id", "category", F.length("text").alias("n"),
                                F.col("text").isNull().alias("is_null"))
    per_note = narrow.groupBy("row_id", "category", "n", "is_null").agg(_count("copies"))
    return per_note.groupBy("category").agg(
        F.sum("copies").alias("n_rows"), _count("n_notes"),
        F.sum(F.col("is_null").cast("long")).alias("n_null_text"),
        F.sum((F.col("n") == 0).cast("long")).alias("n_empty_text"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_chars"),
        F.coalesce(F.max("n"), F.lit(0)).cast("int").alias("max_chars"))


def note_arrival_delay_profile(note_events: DataFrame) -> DataFrame:
    """Per category: notes with both times, how many took over a day, the longest delay."""
    narrow = note_events.where(F.col("chart_time").isNotNull() & F.col("store_time").isNotNull()) \
        .select("row_id", "category",
                ((F.unix_micros("store_time") - F.unix_micros("chart_time")) / 3.6e9).alias("hours")) \
        .dropDuplicates(["row_id"])
    return narrow.groupBy("category").agg(
        _count("n_notes"), F.sum((F.col("hours") > 24).cast("long")).alias("n_late_1d"),
        F.max("hours").cast("double").alias("max_delay_hours"))


def notes_without_sections(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Non-empty notes of a dictionary type in which no heading line was found."""
    types, _ = bounded_broadcast(dictionary_types(dictionary))
    typed = annotatable(notes).join(types, "doc_type", "left_semi")
    found = segment_sections(typed, dictionary).where(F.col("section_id").isNotNull()) \
        .select("doc_id").distinct()
    return typed.join(found, "doc_id", "left_anti").select(
        F.col("doc_id").alias("row_id"), "doc_type", "category",
        F.length("text").cast("int").alias("n_chars"))


def sentence_length_stats(notes: DataFrame) -> DataFrame:
    """Per document type: notes with sentences, sentence count, mean and max length."""
    per_note = segment_sentences(notes).groupBy("doc_id").agg(
        _count("n"), F.sum(F.col("span_end") - F.col("span_begin")).alias("chars"),
        F.max(F.col("span_end") - F.col("span_begin")).alias("longest"))
    return per_note.join(notes.select("doc_id", "doc_type"), "doc_id").groupBy("doc_type").agg(
        _count("n_notes"), F.sum("n").alias("n_sentences"),
        (F.sum("chars") / F.sum("n")).cast("double").alias("mean_chars"),
        F.max("longest").cast("int").alias("max_chars"))


def _groups_per_note_label(groups: DataFrame) -> DataFrame:
    return groups.groupBy("doc_id", "label").agg(
        _count("n"), F.sum(F.col("span_end") - F.col("span_begin")).alias("chars"))


def phi_counts_by_category(notes: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (category, label): identifier groups, notes holding one, characters covered."""
    per = _groups_per_note_label(groups).join(notes.select("doc_id", "category"), "doc_id")
    return per.groupBy("category", "label").agg(
        F.sum("n").alias("n_groups"), _count("n_notes"), F.sum("chars").cast("long").alias("n_chars"))


def rule_hit_counts(notes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per usable rule: matches over all notes and notes with at least one.

    Only match counts are needed, so each rule's matches are counted in
    the note's row and nothing is exploded but one small row per rule
    that matched.
    """
    rule_list = collect_rules(rules)
    src = annotatable(notes).select("doc_id", "text")
    whole = lambda pattern: F.filter(F.regexp_extract_all("text", F.lit(pattern), 0), lambda m: m != "")
    counts = [F.array(*[F.struct(F.lit(rid).alias("rule_id"), F.size(whole(p)).alias("n"))
                        for rid, _, p in rule_list[i:i + MAX_RULES_PER_PASS]])
              for i in range(0, len(rule_list), MAX_RULES_PER_PASS)]
    none = F.array().cast("array<struct<rule_id:int,n:int>>")
    passes = [src.select(F.explode(c).alias("h")) for c in counts or [none]]
    hits = reduce(DataFrame.unionByName, passes).where(F.col("h.n") > 0) \
        .groupBy(F.col("h.rule_id").alias("rule_id")) \
        .agg(F.sum("h.n").cast("long").alias("n_matches"), _count("n_notes"))
    # The rule set was size-checked by collect_rules above.
    return F.broadcast(rules.select("rule_id", "label")).join(hits, "rule_id", "left").select(
        "rule_id", "label", F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
        F.coalesce("n_notes", F.lit(0)).cast("long").alias("n_notes"))


def term_match_frequency(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """Per normalised term and label: matches over all notes and notes with one."""
    per_note = term_match_rows(notes, terms).groupBy("doc_id", "term", "label").agg(_count("n"))
    found = per_note.groupBy("term", "label").agg(F.sum("n").alias("n_matches"), _count("n_notes"))
    return terms.select("term", "label").join(found, ["term", "label"], "left").select(
        "term", "label", F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
        F.coalesce("n_notes", F.lit(0)).cast("long").alias("n_notes"))


# A heading-like key: letters, spaces, '/' and '-' only.
CANDIDATE_KEY = r"^[\p{L} /-]+\z"


def candidate_headings(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Heading-like line starts that the dictionary lacks for the note's type."""
    lines = F.split("text", "\n", -1)
    keys = F.transform(F.filter(lines, lambda l: l.contains(":")),
                       lambda l: F.lower(F.trim(F.substring_index(l, ":", 1), F.lit(LINE_BLANK))))
    picked = F.filter(keys, lambda k: (F.length(k) > 0) & k.rlike(CANDIDATE_KEY))
    cands = annotatable(notes).select("doc_id", "doc_type", F.explode(picked).alias("candidate"))
    known, _ = bounded_broadcast(dictionary.select("doc_type", F.col("heading").alias("candidate")))
    missing = cands.join(known, ["doc_type", "candidate"], "left_anti")
    per_note = missing.groupBy("doc_id", "doc_type", "candidate").agg(_count("n"))
    return per_note.groupBy("doc_type", "candidate").agg(
        F.sum("n").alias("n_lines"), _count("n_notes"))


def subject_annotation_summary(notes: DataFrame, dictionary: DataFrame, rules: DataFrame,
                               terms: DataFrame) -> DataFrame:
    """One row per patient: notes, sections, sentences, identifier groups, chart dates.

    Per-note counts are computed where the notes live and the patient
    aggregation is partial per task, so a patient holding a large share
    of all notes costs no more than any other key.
    """
    n_sec = segment_sections(notes, dictionary).groupBy("doc_id").agg(_count("n_sections"))
    n_sen = segment_sentences(notes).groupBy("doc_id").agg(_count("n_sentences"))
    n_phi = phi_groups(notes, rules, terms).groupBy("doc_id").agg(_count("n_phi_groups"))
    per_note = notes.select("doc_id", "subject_id", "chart_date") \
        .join(n_sec, "doc_id", "left").join(n_sen, "doc_id", "left").join(n_phi, "doc_id", "left")
    return per_note.groupBy("subject_id").agg(
        _count("n_notes"),
        F.coalesce(F.sum("n_sections"), F.lit(0)).cast("long").alias("n_sections"),
        F.coalesce(F.sum("n_sentences"), F.lit(0)).cast("long").alias("n_sentences"),
        F.coalesce(F.sum("n_phi_groups"), F.lit(0)).cast("long").alias("n_phi_groups"),
        F.min("chart_date").alias("first_chart_date"), F.max("chart_date").alias("last_chart_date"))


def redaction_summary(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Per category: notes, notes changed, redactions and text sizes before and after."""
    base = notes.select("doc_id", "category", "text",
                        F.coalesce(F.length("text"), F.lit(0)).alias("before"))
    masked = apply_groups(base, phi_groups(notes, rules, terms))
    return masked.groupBy("category").agg(
        _count("n_notes"), F.sum((F.col("n_redactions") > 0).cast("long")).alias("n_changed"),
        F.sum("n_redactions").cast("long").alias("n_redactions"),
        F.sum("before").cast("long").alias("chars_before"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("long").alias("chars_after"))


def phi_by_section(notes: DataFrame, dictionary: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (section id, label): identifier groups and notes holding one."""
    sections = segment_sections(notes, dictionary).select(
        "doc_id", F.col("span_begin").alias("tile_begin"), "section_id")
    placed = locate_in_tiles(groups.select("doc_id", "seq", "label", "span_begin"), "span_begin",
                             sections, "tile_begin", ["section_id"])
    per = placed.groupBy("doc_id", "section_id", "label").agg(_count("n"))
    return per.groupBy("section_id", "label").agg(F.sum("n").alias("n_groups"), _count("n_notes"))


def section_coverage_by_category(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per (category, section id): notes with such a section, sections, characters."""
    per = segment_sections(notes, dictionary).groupBy("doc_id", "section_id").agg(
        _count("n"), F.sum(F.col("span_end") - F.col("span_begin")).alias("chars"))
    return per.join(notes.select("doc_id", "category"), "doc_id").groupBy("category", "section_id").agg(
        _count("n_notes"), F.sum("n").alias("n_sections"), F.sum("chars").cast("long").alias("n_chars"))


def phi_values_by_subject(notes: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (patient, label, exact value): occurrences and notes holding one."""
    per = groups.groupBy("doc_id", "label", F.col("span_text").alias("value")).agg(_count("n"))
    return per.join(notes.select("doc_id", "subject_id"), "doc_id") \
        .groupBy("subject_id", "label", "value").agg(F.sum("n").alias("n_occurrences"), _count("n_notes"))


def distinct_phi_values(groups: DataFrame) -> DataFrame:
    """Per label: distinct identifier values and groups.

    Equal values are counted together first, within tasks and then across them, so
    neither a frequent value nor a frequent label is a hot key."""
    values = groups.groupBy("label", "span_text").agg(_count("n"))
    return values.groupBy("label").agg(F.count("*").cast("double").alias("n_values_est"), F.sum("n").alias("n_groups"))


def approx_section_length_quantiles(notes: DataFrame, dictionary: DataFrame,
                                    accuracy: int = 100_000) -> DataFrame:
    """Per section id: section count and estimated median and 90th percentile length."""
    lengths = segment_sections(notes, dictionary).select(
        "section_id", (F.col("span_end") - F.col("span_begin")).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return lengths.groupBy("section_id").agg(_count("n_sections"), q.alias("q")).select(
        "section_id", "n_sections", F.col("q")[0].cast("double").alias("p50_chars"),
        F.col("q")[1].cast("double").alias("p90_chars"))


def dedupe_note_events(note_events: DataFrame) -> DataFrame:
    """One row per ``row_id`` with all its columns and its number of copies."""
    cols = [c for c in note_events.columns if c != "row_id"]
    return note_events.groupBy("row_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).cast("int").alias("n_copies"))


def validate_note_events(note_events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Notes annotation cannot use as they are, with one boolean per reason.

    Flags are computed on narrow columns before the shuffle, so the text
    is never moved.
    """
    narrow = note_events.select(
        "row_id", "doc_type",
        F.col("text").isNull().alias("null_text"),
        (F.col("text").isNotNull() & (F.trim("text", F.lit(BLANK)) == "")).alias("blank_text"),
        F.coalesce(F.col("is_error") == 1, F.lit(False)).alias("flagged_error"))
    per = narrow.groupBy("row_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_copies"), F.first("doc_type").alias("doc_type"),
        F.first("null_text").alias("null_text"), F.first("blank_text").alias("blank_text"),
        F.first("flagged_error").alias("flagged_error"))
    types, _ = bounded_broadcast(dictionary_types(dictionary).withColumn("known", F.lit(True)))
    flagged = per.join(types, "doc_type", "left").select(
        "row_id", "n_copies", (F.col("n_copies") > 1).alias("repeated"), "null_text", "blank_text",
        F.col("known").isNull().alias("no_dictionary_type"), "flagged_error")
    return flagged.where(F.col("repeated") | F.col("null_text") | F.col("blank_text")
                         | F.col("no_dictionary_type") | F.col("flagged_error"))


# --- DuckDB SQL stating each report's result, over views named after the
# export's tables.  They build on the operators' own SQL statements.

def _report_sql() -> dict[str, str]:
    from notespark.operators.deid import DEIDENTIFIED_NOTES_SQL, MERGED_GROUPS_SQL
    from notespark.operators.dictionary_spans import DICTIONARY_SPANS_SQL
    from notespark.operators.section_dictionary import USABLE_HEADINGS_SQL
    from notespark.operators.sections import SECTIONS_SQL
    from notespark.operators.sentences import SENTENCES_SQL
    from notespark.operators.phi_terms import USABLE_TERMS_SQL

    notes = "SELECT DISTINCT row_id AS doc_id, doc_type, category, subject_id, chart_date, text FROM note_events"
    rules = r"""SELECT upper(trim(label, ' ' || chr(9) || chr(13) || chr(10))) AS label, pattern,
                       min(rule_id) AS rule_id
                FROM phi_patterns WHERE pattern IS NOT NULL AND NOT regexp_matches('', pattern)
                GROUP BY 1, 2"""
    sql = {}
    sql["note_length_profile"] = """
WITH d AS (SELECT DISTINCT row_id, category, length(text) AS n, text IS NULL AS is_null FROM note_events),
r AS (SELECT category, count(*) AS n_rows FROM note_events GROUP BY category)
SELECT d.category, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_notes,
       CAST(sum(CAST(d.is_null AS INTEGER)) AS BIGINT) AS n_null_text,
       CAST(sum(CASE WHEN d.n = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_empty_text,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS total_chars, CAST(coalesce(max(d.n), 0) AS INTEGER) AS max_chars
FROM d JOIN r ON d.category = r.category GROUP BY d.category, r.n_rows"""
    sql["note_arrival_delay_profile"] = """
WITH d AS (SELECT DISTINCT row_id, category, chart_time, store_time FROM note_events
           WHERE chart_time IS NOT NULL AND store_time IS NOT NULL)
SELECT category, CAST(count(*) AS BIGINT) AS n_notes,
       CAST(sum(CASE WHEN epoch_us(store_time) - epoch_us(chart_time) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT)
         AS n_late_1d,
       CAST(max((epoch_us(store_time) - epoch_us(chart_time)) / 3.6e9) AS DOUBLE) AS max_delay_hours
FROM d GROUP BY category"""
    sql["notes_without_sections"] = f"""
WITH s AS ({SECTIONS_SQL}), dict AS ({USABLE_HEADINGS_SQL}), n AS ({notes})
SELECT CAST(doc_id AS BIGINT) AS row_id, doc_type, category, CAST(length(text) AS INTEGER) AS n_chars
FROM n WHERE text IS NOT NULL AND length(text) > 0 AND doc_type IN (SELECT doc_type FROM dict)
  AND doc_id NOT IN (SELECT doc_id FROM s WHERE section_id IS NOT NULL)"""
    sql["sentence_length_stats"] = f"""
WITH s AS ({SENTENCES_SQL}), n AS ({notes})
SELECT n.doc_type, CAST(count(DISTINCT s.doc_id) AS BIGINT) AS n_notes, CAST(count(*) AS BIGINT) AS n_sentences,
       CAST(avg(s.span_end - s.span_begin) AS DOUBLE) AS mean_chars,
       CAST(max(s.span_end - s.span_begin) AS INTEGER) AS max_chars
FROM s JOIN n ON s.doc_id = n.doc_id GROUP BY n.doc_type"""
    sql["phi_counts_by_category"] = f"""
WITH g AS ({MERGED_GROUPS_SQL}), n AS ({notes})
SELECT n.category, g.label, CAST(count(*) AS BIGINT) AS n_groups, CAST(count(DISTINCT g.doc_id) AS BIGINT) AS n_notes,
       CAST(sum(g.span_end - g.span_begin) AS BIGINT) AS n_chars
FROM g JOIN n ON g.doc_id = n.doc_id GROUP BY n.category, g.label"""
    sql["rule_hit_counts"] = f"""
WITH r AS ({rules}), n AS ({notes}),
m AS (SELECT r.rule_id, n.doc_id, len(regexp_extract_all(n.text, r.pattern)) AS k
      FROM r, n WHERE n.text IS NOT NULL)
SELECT r.rule_id, r.label, CAST(coalesce(sum(m.k), 0) AS BIGINT) AS n_matches,
       CAST(count(DISTINCT CASE WHEN m.k > 0 THEN m.doc_id END) AS BIGINT) AS n_notes
FROM r LEFT JOIN m ON r.rule_id = m.rule_id GROUP BY r.rule_id, r.label"""
    sql["term_match_frequency"] = rf"""
WITH t AS ({USABLE_TERMS_SQL}), d AS ({DICTIONARY_SPANS_SQL}),
k AS (SELECT doc_id, label, lower(array_to_string(regexp_extract_all(span_text, '[\p{{L}}\p{{N}}]+'), ' ')) AS term
      FROM d)
SELECT t.term, t.label, CAST(count(k.doc_id) AS BIGINT) AS n_matches,
       CAST(count(DISTINCT k.doc_id) AS BIGINT) AS n_notes
FROM t LEFT JOIN k ON t.term = k.term AND t.label = k.label GROUP BY t.term, t.label"""
    sql["candidate_headings"] = rf"""
WITH dict AS ({USABLE_HEADINGS_SQL}), n AS ({notes}),
l AS (SELECT doc_id, doc_type, unnest(string_split(text, chr(10))) AS line
      FROM n WHERE text IS NOT NULL AND length(text) > 0),
c AS (SELECT doc_id, doc_type, lower(trim(split_part(line, ':', 1), ' ' || chr(9) || chr(13))) AS candidate
      FROM l WHERE contains(line, ':'))
SELECT c.doc_type, c.candidate, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT c.doc_id) AS BIGINT) AS n_notes
FROM c WHERE c.candidate <> '' AND regexp_full_match(c.candidate, '[\p{{L}} /-]+')
  AND NOT EXISTS (SELECT 1 FROM dict WHERE dict.doc_type = c.doc_type AND dict.heading = c.candidate)
GROUP BY c.doc_type, c.candidate"""
    sql["subject_annotation_summary"] = f"""
WITH n AS ({notes}),
a AS (SELECT doc_id, count(*) AS k FROM ({SECTIONS_SQL}) GROUP BY doc_id),
b AS (SELECT doc_id, count(*) AS k FROM ({SENTENCES_SQL}) GROUP BY doc_id),
c AS (SELECT doc_id, count(*) AS k FROM ({MERGED_GROUPS_SQL}) GROUP BY doc_id)
SELECT n.subject_id, CAST(count(*) AS BIGINT) AS n_notes, CAST(coalesce(sum(a.k), 0) AS BIGINT) AS n_sections,
       CAST(coalesce(sum(b.k), 0) AS BIGINT) AS n_sentences, CAST(coalesce(sum(c.k), 0) AS BIGINT) AS n_phi_groups,
       min(n.chart_date) AS first_chart_date, max(n.chart_date) AS last_chart_date
FROM n LEFT JOIN a ON a.doc_id = n.doc_id LEFT JOIN b ON b.doc_id = n.doc_id LEFT JOIN c ON c.doc_id = n.doc_id
GROUP BY n.subject_id"""
    sql["redaction_summary"] = f"""
WITH m AS ({DEIDENTIFIED_NOTES_SQL}), n AS ({notes})
SELECT n.category, CAST(count(*) AS BIGINT) AS n_notes,
       CAST(sum(CASE WHEN m.n_redactions > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_changed,
       CAST(sum(m.n_redactions) AS BIGINT) AS n_redactions,
       CAST(sum(coalesce(length(n.text), 0)) AS BIGINT) AS chars_before,
       CAST(sum(coalesce(length(m.text), 0)) AS BIGINT) AS chars_after
FROM n JOIN m ON m.doc_id = n.doc_id GROUP BY n.category"""
    sql["phi_by_section"] = f"""
WITH g AS ({MERGED_GROUPS_SQL}), s AS ({SECTIONS_SQL})
SELECT s.section_id, g.label, CAST(count(*) AS BIGINT) AS n_groups, CAST(count(DISTINCT g.doc_id) AS BIGINT) AS n_notes
FROM g JOIN s ON g.doc_id = s.doc_id AND g.span_begin >= s.span_begin AND g.span_begin < s.span_end
GROUP BY s.section_id, g.label"""
    sql["section_coverage_by_category"] = f"""
WITH s AS ({SECTIONS_SQL}), n AS ({notes})
SELECT n.category, s.section_id, CAST(count(DISTINCT s.doc_id) AS BIGINT) AS n_notes,
       CAST(count(*) AS BIGINT) AS n_sections, CAST(sum(s.span_end - s.span_begin) AS BIGINT) AS n_chars
FROM s JOIN n ON s.doc_id = n.doc_id GROUP BY n.category, s.section_id"""
    sql["phi_values_by_subject"] = f"""
WITH g AS ({MERGED_GROUPS_SQL}), n AS ({notes})
SELECT n.subject_id, g.label, g.span_text AS value, CAST(count(*) AS BIGINT) AS n_occurrences,
       CAST(count(DISTINCT g.doc_id) AS BIGINT) AS n_notes
FROM g JOIN n ON g.doc_id = n.doc_id GROUP BY n.subject_id, g.label, g.span_text"""
    sql["extract_section_text"] = f"""
WITH s AS ({SECTIONS_SQL})
SELECT doc_id, section_id, string_agg(span_text, '' ORDER BY seq) AS text,
       CAST(count(*) AS INTEGER) AS n_sections, min(span_begin) AS first_begin
FROM s WHERE section_id IN (9, 15, 22, 26) GROUP BY doc_id, section_id"""
    sql["validate_note_events"] = rf"""
WITH dict AS ({USABLE_HEADINGS_SQL}),
d AS (SELECT row_id, count(*) AS n_copies, any_value(doc_type) AS doc_type, any_value(text IS NULL) AS null_text,
             any_value(text IS NOT NULL AND trim(text, ' ' || chr(9) || chr(13) || chr(10)) = '') AS blank_text,
             any_value(coalesce(is_error = 1, false)) AS flagged_error
      FROM note_events GROUP BY row_id),
f AS (SELECT row_id, CAST(n_copies AS INTEGER) AS n_copies, n_copies > 1 AS repeated, null_text, blank_text,
             doc_type IS NULL OR doc_type NOT IN (SELECT doc_type FROM dict) AS no_dictionary_type, flagged_error
      FROM d)
SELECT * FROM f WHERE repeated OR null_text OR blank_text OR no_dictionary_type OR flagged_error"""
    sql["sections_with_sentences"] = f"""
WITH s AS ({SECTIONS_SQL}), t AS ({SENTENCES_SQL})
SELECT t.doc_id, t.seq AS sentence_seq, s.seq AS section_seq, s.section_id, t.span_begin, t.span_end, t.span_text
FROM t JOIN s ON t.doc_id = s.doc_id AND t.span_begin >= s.span_begin AND t.span_begin < s.span_end"""
    sql["sentences_with_phi"] = f"""
WITH g AS ({MERGED_GROUPS_SQL}), t AS ({SENTENCES_SQL})
SELECT t.doc_id, t.seq, t.span_begin, t.span_end, t.span_text, list_sort(list_distinct(list(g.label))) AS labels,
       CAST(count(*) AS INTEGER) AS n_groups
FROM t JOIN g ON t.doc_id = g.doc_id AND g.span_begin < t.span_end AND g.span_end > t.span_begin
GROUP BY t.doc_id, t.seq, t.span_begin, t.span_end, t.span_text"""
    return sql


# Report name -> DuckDB SQL of its result.
REPORT_SQL = _report_sql()
