"""Deliveries for research: pseudonymised releases, charts of hospital stays and concept mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notespark.operators.deid import apply_groups, bracketed_label, deidentify, detect_phi, phi_groups
from notespark.operators.dictionary_spans import annotate_dictionary
from notespark.operators.phi_rules import load_phi_rules
from notespark.operators.phi_terms import load_phi_terms
from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import segment_sections
from notespark.operators.sentences import segment_sentences
from notespark.operators.tokens import tokenize_notes
from notespark.plans.reviews import pseudonymize_notes
from notespark.session import stored
from notespark.sinks.single_file import export_single_file
from notespark.sinks.tables import replace_tables
from notespark.sources.csv_file import read_csv_file
from notespark.sources.notes import distinct_notes

LONGEST_SHIFT = 365
NEGATIONS = ("no", "denies", "without")
MENTION_SCHEMA = ("doc_id BIGINT, concept_id INT, section_id INT, sentence_seq INT, span_begin INT, span_end INT, "
                  "span_text STRING, negated BOOLEAN")


def keyed_hash(key: str, kind: str, value: str) -> Column:
    """Hexadecimal digits that depend on the secret key, the kind of value and the value; null for null."""
    parts = F.to_json(F.struct(F.lit(key).alias("key"), F.lit(kind).alias("kind"), F.col(value).alias("value")))
    return F.when(F.col(value).isNotNull(), F.sha2(parts, 256))


def id_code(key: str, kind: str, value: str) -> Column:
    """Code of an id.  Half of the digits, 128 bits, still keep different ids apart."""
    return F.substring(keyed_hash(key, kind, value), 1, 32)


def day_shift(key: str) -> Column:
    """Days that all dates of a patient move by: up to a year, either way, never 0."""
    n = F.pmod(F.conv(F.substring(keyed_hash(key, "shift", "subject_id"), 1, 15), 16, 10).cast("bigint"), F.lit(2 * LONGEST_SHIFT))
    return (n - F.when(n < LONGEST_SHIFT, LONGEST_SHIFT).otherwise(LONGEST_SHIFT - 1)).cast("int")


DATE_FORMS = {r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z": "yyyy-MM-dd", r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z": "dd.MM.yyyy",
              r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z": "M/d/yyyy"}
"""Ways to write a date that can be moved, with their formats."""
MOVABLE_YEARS = (1900, 8999)


def moved_date(written: Column, days: Column) -> Column:
    """The date ``written`` in one of ``DATE_FORMS``, moved by ``days`` and written alike; null for all other texts."""
    moved = []
    for pattern, form in DATE_FORMS.items():
        day = F.try_to_date(F.when(written.rlike(pattern), written), form)
        moved.append(F.when(F.year(day).between(*MOVABLE_YEARS), F.date_format(F.date_add(day, days), form)))
    return F.coalesce(*moved)


def shift_note_dates(notes: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``notes`` (doc_id, subject_id, text) with dates moved and all other identifiers masked.

    All dates of a patient move by the number of days that a release under the same ``key``
    uses, so the time between them stays.  What is labelled DATE but is no real date is
    masked as well.  ``n_shifted`` counts moved dates, ``n_redactions`` masked groups."""
    owned = groups.join(notes.select("doc_id", day_shift(key).alias("days")), "doc_id")
    marked = owned.withColumn("moved", F.when(F.col("label") == "DATE", moved_date(F.col("span_text"), F.col("days"))))
    shown = apply_groups(notes.select("doc_id", "text"), marked, shown=F.coalesce("moved", bracketed_label()),
                         counts={"n_shifted": F.count("moved")})
    return shown.select("doc_id", "text", F.col("n_shifted").cast("int").alias("n_shifted"),
                        (F.col("n_redactions") - F.col("n_shifted")).cast("int").alias("n_redactions"))


def pseudonymized_release_job(spark: SparkSession, note_events: DataFrame, phi_patterns: DataFrame, phi_terms: DataFrame,
                              key: str, release: str, linkage: str, quarantine: str, data_folder: str) -> DataFrame:
    """Write a research copy of the notes and return it with each note's original ``row_id``.

    Ids become codes, all dates of a patient move by the same number of days, and identifiers
    in texts become pseudonyms.  All three depend on ``key``: the same key gives the same
    release, and without it nothing leads back.  The release holds no original id; only the
    linkage table (``row_id, note_code``) connects the two, so keep it apart.

    Notes in which masking leaves something that the detectors still find are not released;
    the quarantine table lists the findings.  All three tables are replaced together."""
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)
    notes = distinct_notes(note_events, "subject_id", "hadm_id", "cgid", "chart_date", "chart_time", "store_time",
                           "category", "description", "is_error")
    groups = stored(phi_groups(notes, rules, terms))
    residual = stored(detect_phi(stored(apply_groups(notes.select("doc_id", "text"), groups)), rules, terms))
    clean = notes.join(residual.select("doc_id").distinct(), "doc_id", "left_anti")
    texts = pseudonymize_notes(clean, groups.join(clean.select("doc_id"), "doc_id"), key).select("doc_id", "text")
    days = F.make_interval(days=F.col("days"))
    coded = stored(clean.drop("text").withColumn("days", day_shift(key)).join(texts, "doc_id").select(
        F.col("doc_id").alias("row_id"), id_code(key, "note", "doc_id").alias("note_code"),
        id_code(key, "subject", "subject_id").alias("subject_code"), id_code(key, "stay", "hadm_id").alias("stay_code"),
        id_code(key, "caregiver", "cgid").alias("caregiver_code"), F.date_add("chart_date", F.col("days")).alias("chart_date"),
        (F.col("chart_time") + days).alias("chart_time"), (F.col("store_time") + days).alias("store_time"),
        "category", "description", "is_error", "doc_type", "text"))
    # Rows leave in order of their codes, which says nothing about the original order.
    tables = replace_tables({release: coded.drop("row_id").repartitionByRange("note_code").sortWithinPartitions("note_code"),
                             linkage: coded.select("row_id", "note_code"), quarantine: residual}, data_folder)
    return tables[linkage].join(tables[release], "note_code").select(*coded.columns)


def stay_chart_job(spark: SparkSession, note_events: DataFrame, phi_patterns: DataFrame, phi_terms: DataFrame,
                   table: str, data_folder: str) -> DataFrame:
    """Write one document for each hospital stay, its de-identified notes in order of time, and return the table.

    Notes without a stay or a text and notes marked as errors are left out.  Notes follow by
    chart date, then chart time with missing ones first, then id, with a line feed between
    two.  Each run replaces the whole table."""
    used = distinct_notes(note_events.where("hadm_id is not null and text is not null and text != '' and is_error is distinct from 1"),
                          "subject_id", "hadm_id", "chart_date", "chart_time")
    masked = deidentify(used, load_phi_rules(phi_patterns), load_phi_terms(phi_terms))
    note = F.struct("chart_date", F.col("chart_time").isNotNull().alias("timed"), "chart_time", "doc_id", "text")
    stays = used.drop("text").join(masked.select("doc_id", "text"), "doc_id").groupBy("subject_id", "hadm_id").agg(
        F.array_sort(F.collect_list(note)).alias("notes"))
    charts = stays.select("subject_id", "hadm_id", F.size("notes").alias("n_notes"), F.col("notes.doc_id").alias("note_ids"),
                          F.array_join("notes.text", "\n").alias("text"))
    return replace_tables({table: charts}, data_folder)[table]


def concept_mentions(notes: DataFrame, concepts: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Where notes mention listed concepts, in which section and sentence, and whether negated (see ``MENTION_SCHEMA``).

    ``concepts`` has ``concept_id, term``.  Terms match whole words as name lists do.  A match
    inside a longer one of the same concept is left out.  A mention is negated when an
    earlier word of its sentence is one of ``NEGATIONS``.  Without a ``dictionary``, sections
    are not looked up.

    Sections, sentences, negating words and matches of a note pass by once in order of
    position; each match takes the last of the others that came before it."""
    lists = concepts.select("term", F.col("concept_id").cast("string").alias("label"), F.lit("concepts").alias("list_name"))
    longer = Window.partitionBy("doc_id", "label").orderBy("span_begin", F.desc("span_end")).rowsBetween(Window.unboundedPreceding, -1)
    found = annotate_dictionary(notes, load_phi_terms(lists)).withColumn("reach", F.max("span_end").over(longer))
    found = found.where("reach is null or span_end > reach")

    # At one position, a section and a sentence come before a match, and its own first word after it.
    sections = notes.select("doc_id", F.lit(0).alias("span_begin"), F.lit(None).cast("int").alias("section_id")) if dictionary is None \
        else segment_sections(notes, dictionary)
    kinds = {"section": (0, sections, F.struct("section_id")),
             "sentence": (0, segment_sentences(notes), F.struct("seq", "span_begin")),
             "match": (1, found, F.struct("label", "span_begin", "span_end", "span_text")),
             "negation": (2, tokenize_notes(notes).where(F.lower("token").isin(*NEGATIONS)), F.struct("span_begin"))}
    passing = None
    for name, (turn, rows, content) in kinds.items():
        some = rows.select("doc_id", F.col("span_begin").alias("at"), F.lit(turn).alias("turn"), content.alias(name))
        passing = some if passing is None else passing.unionByName(some, allowMissingColumns=True)
    so_far = Window.partitionBy("doc_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    last = lambda c: F.last(c, ignorenulls=True).over(so_far).alias(c)
    placed = passing.select("doc_id", "match", last("section"), last("sentence"), last("negation")).where("match is not null")
    return placed.select(
        "doc_id", F.col("match.label").cast("int").alias("concept_id"), "section.section_id", F.col("sentence.seq").alias("sentence_seq"),
        "match.span_begin", "match.span_end", "match.span_text",
        F.coalesce(F.col("negation.span_begin") >= F.col("sentence.span_begin"), F.lit(False)).alias("negated"))


def concept_mentions_job(spark: SparkSession, note_events: DataFrame, section_refs: DataFrame, concepts: DataFrame,
                         staging_folder: str, destination: str, overwrite: bool = False) -> DataFrame:
    """Write all concept mentions as one ordered CSV file and return its records."""
    found = concept_mentions(distinct_notes(note_events), concepts, load_section_dictionary(section_refs))
    export_single_file(found, destination, staging_folder, ["doc_id", "span_begin", "concept_id"], overwrite)
    return read_csv_file(spark, destination, MENTION_SCHEMA)


def concept_cohort_job(spark: SparkSession, note_events: DataFrame, concepts: DataFrame, sought: int, excluded: int, least_days: int,
                       table: str, report: str, data_folder: str) -> DataFrame:
    """Write the patients whose notes assert one concept on ``least_days`` days and another not before, and return them.

    Negated mentions and notes marked as errors do not count.  ``index_date`` is the first day
    with the sought concept; a mention of the excluded one on that day or before it rules the
    patient out.  The table ``report`` (step, criterion, n_patients) tells how many patients
    are left after each criterion.  Both tables are replaced together."""
    usable = distinct_notes(note_events.where("is_error is distinct from 1"), "subject_id", "chart_date")
    mentions = concept_mentions(usable, concepts.where(F.col("concept_id").isin(sought, excluded)), None).where("not negated")
    # One row for each note and concept, then one for each day, so that no patient is a hot key.
    days = mentions.select("doc_id", (F.col("concept_id") == sought).alias("sought")).distinct().join(
        usable.select("doc_id", "subject_id", "chart_date"), "doc_id").groupBy("subject_id", "chart_date").agg(
        F.count_if("sought").alias("n"), F.min(F.when(F.col("sought"), F.col("doc_id"))).alias("first"), F.count_if(~F.col("sought")).alias("others"))
    found = days.groupBy("subject_id").agg(
        F.min(F.when(F.col("n") > 0, F.struct("chart_date", "first"))).alias("index"), F.count_if(F.col("n") > 0).alias("n_days"),
        F.sum("n").alias("n_notes"), F.min(F.when(F.col("others") > 0, F.col("chart_date"))).alias("other_date"))
    patients = stored(note_events.groupBy("subject_id").agg(F.max("chart_date").alias("last_chart_date")).join(found, "subject_id", "left"))
    asserted = F.col("index").isNotNull()
    often = asserted & (F.col("n_days") >= least_days)
    alone = often & (F.col("other_date").isNull() | (F.col("other_date") > F.col("index.chart_date")))
    steps = {"patients with notes": F.lit(True), f"concept {sought} asserted": asserted, f"on {least_days} days or more": often,
             f"concept {excluded} not asserted until then": alone}
    counts = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("criterion"), F.count_if(holds).alias("n_patients"))
              for i, (name, holds) in enumerate(steps.items())]
    cohort = patients.where(alone).select(
        "subject_id", F.col("index.chart_date").alias("index_date"), F.col("index.first").alias("index_doc_id"), "n_days", "n_notes", "last_chart_date")
    return replace_tables({table: cohort, report: patients.agg(F.array(*counts).alias("steps")).select(F.inline("steps"))}, data_folder)[table]
