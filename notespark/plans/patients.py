"""Patient records that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.operators.components import connected_components
from notespark.operators.regex_spans import annotate_regex
from notespark.session import stored


def linked_patient_groups(notes: DataFrame, rules: DataFrame, labels: list[str]) -> DataFrame:
    """Patients whose notes hold a number of another patient: ``subject_id, group_id, n_patients, n_shared_values``.

    They are duplicate records of one person, or a note was filed under the wrong patient.
    ``notes`` has ``doc_id, subject_id, text``; ``labels`` are those of identifiers that belong
    to one person, such as a record number.  Two numbers are equal when label and digits are.
    A group holds all patients that are linked directly or through others, and is named
    after the smallest of them.

    Each value links its patients to the smallest one only, so a number in very many notes
    gives as many links as it has patients, not one for each two of them."""
    digits = F.regexp_replace("span_text", "[^0-9]", "")
    found = annotate_regex(notes, rules).where(F.col("label").isin(labels)).select("doc_id", "label", digits.alias("number"))
    values = stored(found.where("number != ''").join(notes.select("doc_id", "subject_id"), "doc_id")
                    .select("subject_id", "label", "number").distinct())
    shared = values.groupBy("label", "number").agg(F.min("subject_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = stored(values.join(shared, ["label", "number"]).select("subject_id", "first"))
    joined = connected_components(links.select(F.col("subject_id").alias("one"), F.col("first").alias("other")), stored)
    own = links.groupBy("subject_id").agg(F.count("*").alias("n_shared_values"))
    grouped = own.join(joined.withColumnRenamed("node", "subject_id"), "subject_id", "left").select(
        "subject_id", F.coalesce("component", "subject_id").alias("group_id"), "n_shared_values")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("n_patients"))
    return grouped.join(sizes, "group_id").select("subject_id", "group_id", "n_patients", "n_shared_values")
