"""Research deliveries.  All people, numbers and notes are made up."""
import uuid
from datetime import date, datetime

import pytest

from notespark.plans.research import concept_cohort_job, concept_mentions_job, pseudonymized_release_job, stay_chart_job

EVENTS = ("row_id bigint, subject_id bigint, hadm_id bigint, chart_date date, chart_time timestamp, store_time timestamp, "
          "category string, description string, cgid bigint, is_error int, doc_type int, text string")


def event(row, subject, stay, day, hour, text, error=None, doc_type=1):
    time = None if hour is None else datetime(2020, 1, day, hour)
    return (row, subject, stay, date(2020, 1, day), time, None, "Nursing", "Report", 77, error, doc_type, text)


@pytest.fixture
def phi(spark):
    return (spark.createDataFrame([(1, "MRN", r"MRN \d+"), (2, "ODD", r"\[MRN\] \d")], "rule_id int, label string, pattern string"),
            spark.createDataFrame([("Ana Moor", "NAME", "made up")], "term string, label string, list_name string"))


def release(spark, phi, events, key, folder):
    names = [f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("release", "linkage", "held")]
    rows = pseudonymized_release_job(spark, events, *phi, key, *names, folder).collect()
    return {r.row_id: r for r in rows}, *[spark.table(n) for n in names]


def test_a_release_keeps_intervals_and_hides_ids(spark, phi, tmp_path):
    events = [event(1, 10, 5, 1, 8, "Ana Moor, MRN 123"), event(2, 10, 5, 4, 20, "ana moor"), event(3, 11, None, 1, None, None),
              event(4, 11, 6, 2, 1, "MRN 12 3"), event(1, 10, 5, 1, 8, "Ana Moor, MRN 123")]
    events = spark.createDataFrame(events, EVENTS)
    rows, released, linkage, held = release(spark, phi, events, "secret", f"file://{tmp_path}/a")
    assert sorted(rows) == [1, 2, 3]
    assert {r.doc_id for r in held.collect()} == {4}  # "[MRN] 3" matches a rule again
    a, b, c = rows[1], rows[2], rows[3]
    assert (b.chart_time - a.chart_time).total_seconds() == 84 * 3600 and (b.chart_date - a.chart_date).days == 3
    assert a.chart_time.hour == 8 and a.chart_date != date(2020, 1, 1) and c.chart_time is None and c.stay_code is None
    assert a.subject_code == b.subject_code != c.subject_code and len({r.note_code for r in rows.values()}) == 3
    assert "123" not in a.text and "Moor" not in a.text and a.text.startswith("[NAME_") and c.text is None
    assert not {"row_id", "subject_id", "hadm_id", "cgid"} & set(released.columns)
    assert linkage.columns == ["row_id", "note_code"]
    assert release(spark, phi, events, "secret", f"file://{tmp_path}/b")[0] == rows
    other = release(spark, phi, events, "other", f"file://{tmp_path}/c")[0]
    assert not {r.note_code for r in other.values()} & {r.note_code for r in rows.values()}


def test_stay_charts_follow_time_and_are_replaced(spark, phi, tmp_path):
    table, folder = f"charts_{uuid.uuid4().hex[:8]}", f"file://{tmp_path}/charts"
    events = [event(9, 1, 5, 2, 3, "late"), event(8, 1, 5, 2, None, " no time "), event(7, 1, 5, 2, None, "same"), event(6, 1, 5, 1, 9, "Ana Moor"),
              event(5, 1, 5, 1, 9, "same"), event(4, 1, 5, 1, 1, "error", error=1), event(3, 1, 5, 1, 1, ""), event(2, 1, 5, 1, 1, None),
              event(1, 1, None, 1, 1, "no stay"), event(10, 1, 6, 1, 1, "other", error=0), event(9, 1, 5, 2, 3, "late")]
    rows = {r.hadm_id: r for r in stay_chart_job(spark, spark.createDataFrame(events, EVENTS), *phi, table, folder).collect()}
    assert sorted(rows) == [5, 6] and rows[6].text == "other"
    assert rows[5].note_ids == [5, 6, 7, 8, 9] and rows[5].n_notes == 5
    assert rows[5].text == "same\n[NAME]\nsame\n no time \nlate"
    again = stay_chart_job(spark, spark.createDataFrame(events[-2:-1], EVENTS), *phi, table, folder)
    assert [r.hadm_id for r in again.collect()] == [6] == [r.hadm_id for r in spark.table(table).collect()]


def test_mentions_know_their_section_sentence_and_negation(spark, tmp_path):
    text = "Fever. Denies chest\npain, fever. Diabetes   Mellitus!\nPlan: no heparin.\nno: diabetes\nfever no"
    events = spark.createDataFrame([event(1, 1, 1, 1, 1, text), event(2, 1, 1, 1, 1, None), event(1, 1, 1, 1, 1, text)], EVENTS)
    refs = spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string")
    concepts = spark.createDataFrame([(2, "diabetes"), (2, "diabetes mellitus"), (3, "Mellitus"), (4, "fever"), (5, "chest pain"), (6, "heparin"),
                                      (8, "no")], "concept_id int, term string")
    out = concept_mentions_job(spark, events, refs, concepts, f"file://{tmp_path}/parts", f"file://{tmp_path}/mentions.csv").collect()
    assert [(r.concept_id, r.section_id, r.sentence_seq, r.span_text, r.negated) for r in out] == [
        (4, None, 0, "Fever", False), (5, None, 1, "chest\npain", True), (4, None, 2, "fever", False), (2, None, 3, "Diabetes   Mellitus", False), (3, None, 3, "Mellitus", False),
        (8, 7, 4, "no", False), (6, 7, 4, "heparin", True), (8, 7, 5, "no", False), (2, 7, 5, "diabetes", True),
        (4, 7, 6, "fever", False), (8, 7, 6, "no", False)]
    assert [r.span_begin for r in out] == sorted(r.span_begin for r in out)


def test_a_cohort_needs_several_days_and_no_earlier_exclusion(spark, tmp_path):
    run = uuid.uuid4().hex[:8]
    concepts = spark.createDataFrame([(2, "diabetes"), (5, "pneumothorax"), (6, "fever")], "concept_id int, term string")
    events = [event(1, 1, 1, 3, 1, "Diabetes."), event(2, 1, 1, 2, 1, "diabetes, fever"), event(9, 1, 1, 2, 9, "diabetes diabetes"), event(3, 1, 1, 4, 1, "pneumothorax"),
              event(4, 1, 1, 9, 1, None, error=1), event(2, 1, 1, 2, 1, "diabetes, fever"),
              event(11, 2, 1, 2, 1, "diabetes"), event(12, 2, 1, 3, 1, "no diabetes"), event(13, 2, 1, 4, 1, "diabetes", error=1),
              event(21, 3, 1, 2, 1, "diabetes"), event(22, 3, 1, 3, 1, "diabetes"), event(23, 3, 1, 2, 8, "pneumothorax"),
              event(31, 4, 1, 2, 1, "well"), event(41, 5, 1, 1, 1, "denies pneumothorax"), event(42, 5, 1, 2, 1, "diabetes"), event(43, 5, 1, 3, 1, "diabetes")]
    out = concept_cohort_job(spark, spark.createDataFrame(events, EVENTS), concepts, 2, 5, 2, f"cohort_{run}", f"steps_{run}", f"file://{tmp_path}/cohort")
    day = lambda d: date(2020, 1, d)
    assert sorted(map(tuple, out.collect())) == [(1, day(2), 2, 2, 3, day(9)), (5, day(2), 42, 2, 2, day(3))]
    assert [r.n_patients for r in spark.table(f"steps_{run}").orderBy("step").collect()] == [5, 4, 3, 2]
