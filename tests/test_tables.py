from datetime import datetime

import pytest
from pyspark.sql import functions as F

from notespark.plans import jobs
from notespark.plans.annotations import ResidualIdentifiersFound
from notespark.plans.incremental import incremental_sections_job
from notespark.sinks.tables import quarantine
from notespark.sources.notes import count_processed
from notespark.streaming.notes import hourly_counts, stream_phi_counts_hourly

# All notes, names and numbers here are made up for the test.
NOTES = "row_id long, doc_type int, text string, store_time timestamp"


def side_tables(spark, pattern="[0-9]{4}"):
    return (spark.createDataFrame([(1, "ID", pattern)], "rule_id int, label string, pattern string"),
            spark.createDataFrame([("Roe", "NAME", "l")], "term string, label string, list_name string"))


def test_quarantine_shows_the_latest_rows(spark, tmp_path):
    for k in (1, 2):
        rows = quarantine(spark.range(k).withColumn("reason", F.lit("x")), "rejected_for_test", str(tmp_path / str(k)))
        assert rows.count() == spark.table("rejected_for_test").count() == k


def test_release_fails_when_identifiers_remain(spark, tmp_path):
    notes = spark.createDataFrame([(1, 1, "Roe 1234", None), (1, 1, "Roe 1234", None)], NOTES)
    rows = jobs.release_notes_job(spark, notes, *side_tables(spark), str(tmp_path / "good")).collect()
    assert [tuple(r) for r in rows] == [(1, "[NAME] [ID]", 2)]
    with pytest.raises(ResidualIdentifiersFound):  # this rule also matches the label it leaves
        jobs.release_notes_job(spark, notes, *side_tables(spark, "1234|ID"), str(tmp_path / "bad"))
    assert not (tmp_path / "bad" / "released").exists()


def test_incremental_sections_are_named_in_the_catalog(spark, tmp_path):
    notes = spark.createDataFrame([(1, 1, "a", None), (2, 1, "plan: b", None)], NOTES)
    refs = spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string")
    for part in (notes.where("row_id = 1"), notes, notes):
        incremental_sections_job(spark, part, refs, str(tmp_path / "state"), table="sections_for_test")
    assert {tuple(r) for r in spark.table("sections_for_test").select("doc_id", "section_id").collect()} == {(1, None), (2, 7)}
    assert spark.table("sections_for_test").count() == 2


def test_hours_are_utc_hours_in_any_time_zone(spark, tmp_path):
    times = ["2021-03-04 10:05:00", "2021-03-04 10:50:00", "2021-03-04 11:10:00"]
    notes = spark.createDataFrame([(i, 1, "1234", t) for i, t in enumerate(times)],
                                  "row_id long, doc_type int, text string, t string").withColumn("store_time", F.to_timestamp("t"))
    notes.drop("t").write.parquet(str(tmp_path / "in"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        stream = spark.readStream.schema(notes.drop("t").schema).parquet(str(tmp_path / "in"))
        stream_phi_counts_hourly(stream, *side_tables(spark), str(tmp_path / "out"), str(tmp_path / "state"), True).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = hourly_counts(spark, str(tmp_path / "out")).select(F.unix_seconds("window_start"), "label", "n_groups", "n_notes")
    hour = int((datetime(2021, 3, 4, 10) - datetime(1970, 1, 1)).total_seconds())
    assert {tuple(r) for r in rows.collect()} == {(hour, "ID", 2, 2), (hour + 3600, "ID", 1, 1)}


def test_records_are_counted_while_they_are_read(spark):
    rows, seen = count_processed(spark.range(7))
    assert len(rows.collect()) == seen.get["n_records"] == 7
