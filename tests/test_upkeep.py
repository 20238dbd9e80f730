"""Updates of delivered tables.  All notes are made up."""
import uuid

from notespark.operators.section_dictionary import load_section_dictionary
from notespark.operators.sections import segment_sections
from notespark.plans.upkeep import dictionary_update_job, patient_withdrawal_job, without_withdrawn
from notespark.sinks.tables import replace_tables
from notespark.sources.notes import distinct_notes

NOTES = [(1, 10, 1, "a\nPlan: b\nMeds: c"), (2, 10, 1, "Plan: b"), (3, 19, 2, "Meds: d"), (4, 19, 1, None), (5, 29, 1, "Meds: e"), (2, 10, 1, "Plan: b")]


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_new_dictionary_changes_only_the_notes_it_affects(spark, tmp_path):
    run, folder = uuid.uuid4().hex[:8], f"file://{tmp_path}/data"
    events = spark.createDataFrame(NOTES, "row_id bigint, subject_id bigint, doc_type int, text string")
    refs = spark.createDataFrame([(7, 1, "plan"), (9, 2, "meds")], "section_id int, doc_type int, heading string")
    old = load_section_dictionary(refs)
    names = [f"{kind}_{run}" for kind in ("sections", "headings", "rejects")]
    replace_tables({names[0]: segment_sections(distinct_notes(events), old).selectExpr("*", "1 as revision"), names[1]: old}, folder)
    (tmp_path / "new.csv").write_text("HEADING,section_id,doc_type\n Plan ,7,1\nmeds,8,1\nMEDS,9,2\nlabs,x,1\n")
    out = rows(dictionary_update_job(spark, events, f"file://{tmp_path}/new.csv", *names, folder))
    new = load_section_dictionary(refs.union(spark.createDataFrame([(8, 1, "meds")], refs.schema)))
    assert [r[:-1] for r in out] == rows(segment_sections(distinct_notes(events), new))
    assert {(r[0], r[-1]) for r in out} == {(1, 2), (2, 1), (3, 1), (5, 2)}
    assert [(r.heading, r.reason) for r in spark.table(names[2]).collect()] == [("labs", "null_field")]
    assert rows(dictionary_update_job(spark, events, f"file://{tmp_path}/new.csv", *names, folder)) == out


def test_withdrawn_patients_leave_every_table_and_stay_out(spark, tmp_path):
    run, folder = uuid.uuid4().hex[:8], f"file://{tmp_path}/data"
    notes, parts, record = (f"{kind}_{run}" for kind in ("notes", "parts", "withdrawals"))
    events = spark.createDataFrame(NOTES, "row_id bigint, subject_id bigint, doc_type int, text string").distinct()
    pieces = spark.createDataFrame([(1, 0), (1, 1), (3, 0), (3, 1), (5, 0)], "doc_id bigint, seq int")
    replace_tables({notes: events, parts: pieces}, folder)
    gone = spark.createDataFrame([(19,), (None,), (19,), (77,)], "subject_id bigint")
    assert without_withdrawn(events, record).count() == 5
    for _ in range(2):
        report = patient_withdrawal_job(spark, gone, notes, {parts: "doc_id"}, record, folder)
        assert rows(report) == sorted([(19, notes, 2), (19, parts, 2), (77, notes, 0), (77, parts, 0)], key=str)
        assert {r.row_id for r in spark.table(notes).collect()} == {1, 2, 5}
        assert rows(spark.table(parts)) == [(1, 0), (1, 1), (5, 0)]
    assert {r.row_id for r in without_withdrawn(events, record).collect()} == {1, 2, 5}
