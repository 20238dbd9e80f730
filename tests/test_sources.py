import gzip

from notespark.plans import jobs
from notespark.sources.csv import read_csv_notes

# All notes and names here are made up for the test.


def test_csv_export_with_only_id_and_text_becomes_one_sections_file(spark, tmp_path):
    with gzip.open(tmp_path / "notes.csv.gz", "wt", encoding="utf-8") as f:
        f.write('ROW_ID,TEXT\n2,"Plan:\nrest"\n1,"intro\nPlan: go"\n')
    refs = spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string")
    out = tmp_path / "out" / "sections.csv"
    rows = jobs.csv_sections_export_job(spark, str(tmp_path / "notes.csv.gz"), refs, str(tmp_path / "stage"), str(out), 2)
    assert out.is_file()
    assert [(r.doc_id, r.seq, r.section_id, r.span_text) for r in rows.orderBy("doc_id", "seq").collect()] == [
        (1, 0, None, "intro\n"), (1, 1, 7, "Plan: go"), (2, 0, 7, "Plan:\nrest")]


def test_timestamps_may_lack_fractions(spark, tmp_path):
    (tmp_path / "t.csv").write_text("A,T\n1,2021-03-04 10:00:00\n2,2021-03-04 10:00:00.250000\n")
    rows = read_csv_notes(spark, str(tmp_path / "t.csv"), {"a": "bigint", "t": "timestamp"}).orderBy("a").collect()
    assert [r.t.microsecond for r in rows] == [0, 250000]
