"""Annotations composed from several operators.

Every function takes frames and returns a frame; reading tables is left
to the caller (see ``notespark.plans.queries``).  Notes come from
``distinct_notes`` and are therefore hash-partitioned by ``doc_id``; all
per-note steps below keep that partitioning, so the notes are shuffled
once however many layers are derived from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.operators.deid import apply_groups, phi_groups
from notespark.operators.dictionary_spans import annotate_dictionary
from notespark.operators.placement import locate_in_tiles, overlapping_seq_range
from notespark.operators.regex_spans import annotate_regex
from notespark.operators.sections import segment_sections
from notespark.operators.sentences import segment_sentences
from notespark.session import stored

SPAN_COLUMNS = ["doc_id", "layer", "label", "span_begin", "span_end", "span_text"]


def section_spans(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Sections in the shared span schema: layer 'section', label the id as text."""
    return segment_sections(notes, dictionary).select(
        "doc_id", F.lit("section").alias("layer"), F.col("section_id").cast("string").alias("label"),
        "span_begin", "span_end", "span_text")


def sentence_spans(notes: DataFrame) -> DataFrame:
    """Sentences in the shared span schema: layer 'sentence', null label."""
    return segment_sentences(notes).select(
        "doc_id", F.lit("sentence").alias("layer"), F.lit(None).cast("string").alias("label"),
        "span_begin", "span_end", "span_text")


def annotation_pipeline(notes: DataFrame,
                        stages: Mapping[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply several annotators to the same notes; union their spans.

    ``stages`` maps a layer name to a transform from notes to rows with
    ``doc_id, label, span_begin, span_end, span_text``.  Layers are
    independent: each reads the notes and none sees another's rows.
    """
    out = None
    for layer, stage in stages.items():
        rows = notes.transform(stage).select(
            "doc_id", F.lit(layer).alias("layer"), F.col("label").cast("string").alias("label"),
            "span_begin", "span_end", "span_text")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no annotation stage given")
    return out


def annotation_layers(notes: DataFrame, dictionary: DataFrame, rules: DataFrame,
                      terms: DataFrame) -> DataFrame:
    """Sections, sentences, pattern and dictionary spans in one schema."""
    return annotation_pipeline(notes, {
        "section": lambda n: section_spans(n, dictionary),
        "sentence": sentence_spans,
        "regex": lambda n: annotate_regex(n, rules),
        "dictionary": lambda n: annotate_dictionary(n, terms),
    })


def sections_with_sentences(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every sentence with the seq and id of the section that holds it."""
    sections = segment_sections(notes, dictionary).select(
        "doc_id", F.col("seq").alias("section_seq"), "section_id", "span_begin")
    sentences = segment_sentences(notes).select(
        "doc_id", F.col("seq").alias("sentence_seq"), "span_begin", "span_end", "span_text")
    placed = locate_in_tiles(sentences, "span_begin", sections.withColumnRenamed("span_begin", "tile_begin"),
                             "tile_begin", ["section_seq", "section_id"])
    return placed.select("doc_id", "sentence_seq", "section_seq", "section_id",
                         "span_begin", "span_end", "span_text")


def deidentified_notes(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """The notes with masked ``text`` and ``n_redactions``; other columns kept."""
    return apply_groups(notes, phi_groups(notes, rules, terms))


def redacted_sections(notes: DataFrame, dictionary: DataFrame, rules: DataFrame,
                      terms: DataFrame) -> DataFrame:
    """Sections of the masked notes, with offsets into the masked text.

    The masked notes are stored first, as segmentation refers to a text many times and
    Spark would mask it anew for each of them."""
    masked = stored(deidentified_notes(notes.select("doc_id", "doc_type", "text"), rules, terms))
    return segment_sections(masked, dictionary)


def redacted_sentences(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Sentences of the masked notes, with offsets into the masked text.

    The masked notes are stored first, so that each text is masked once."""
    masked = stored(deidentified_notes(notes.select("doc_id", "doc_type", "text"), rules, terms))
    return segment_sentences(masked)


def residual_phi(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Spans both detectors still find in the masked notes; empty when clean.

    The masked notes are stored first, as every rule reads them again."""
    masked = stored(deidentified_notes(notes.select("doc_id", "text"), rules, terms).select("doc_id", "text"))
    return annotate_regex(masked, rules).unionByName(annotate_dictionary(masked, terms))


class ResidualIdentifiersFound(RuntimeError):
    """Raised by ``assert_release_clean`` when masked notes still hold identifiers."""


def assert_release_clean(residual: DataFrame, show: int = 20) -> None:
    """Fail the release when ``residual_phi`` found anything."""
    sample = residual.limit(show).collect()
    if sample:
        listed = "; ".join(f"{r.doc_id}:{r.layer}:{r.label}@{r.span_begin}" for r in sample)
        raise ResidualIdentifiersFound(f"identifiers remain after masking: {listed}")


def extract_section_text(notes: DataFrame, dictionary: DataFrame,
                         section_ids: Iterable[int]) -> DataFrame:
    """Per note and chosen section id: the text of those sections joined in order."""
    ids = sorted({int(i) for i in section_ids})
    sections = segment_sections(notes, dictionary).where(F.col("section_id").isin(ids))
    parts = F.array_sort(F.collect_list(F.struct("seq", "span_text")))
    return sections.groupBy("doc_id", "section_id").agg(
        F.array_join(F.transform(parts, lambda p: p["span_text"]), "").alias("text"),
        F.count(F.lit(1)).cast("int").alias("n_sections"),
        F.min("span_begin").alias("first_begin"))


def sentences_with_phi(notes: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Sentences that overlap identifier groups, with the groups' labels."""
    sentences = segment_sentences(notes)
    groups = phi_groups(notes, rules, terms).select(
        "doc_id", "span_begin", "span_end", F.col("seq").alias("group_seq"), "label")
    ranges = overlapping_seq_range(groups, sentences).where(F.col("lo") <= F.col("hi"))
    hits = ranges.select("doc_id", "label", F.explode(F.sequence("lo", "hi")).alias("seq"))
    per_sentence = hits.groupBy("doc_id", "seq").agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count(F.lit(1)).cast("int").alias("n_groups"))
    return sentences.join(per_sentence, ["doc_id", "seq"]).select(
        "doc_id", "seq", "span_begin", "span_end", "span_text", "labels", "n_groups")
