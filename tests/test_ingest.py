"""Loading exports of differing layouts.  The notes are made up."""
import gzip
import uuid
from datetime import date, datetime

import pytest

from notespark.plans.ingest import ingest_exports_job


@pytest.fixture
def load(spark, tmp_path):
    name = uuid.uuid4().hex[:8]
    (tmp_path / "in").mkdir()

    def run(**files):
        for file, text in files.items():
            with gzip.open(tmp_path / "in" / f"{file}.csv.gz", "wt", encoding="utf-8", newline="") as f:
                f.write(text)
        notes = ingest_exports_job(spark, f"file://{tmp_path}/in", f"notes_{name}", f"bad_{name}", f"file://{tmp_path}/data")
        bad = spark.table(f"bad_{name}").collect()
        return {r.row_id: r for r in notes.collect()}, sorted((r.file.rsplit("/")[-1], r.reason, r.record.get("row_id")) for r in bad)

    return run


WHOLE = """ROW_ID,SUBJECT_ID,HADM_ID,CHART_DATE,CHART_TIME,STORE_TIME,CATEGORY,DESCRIPTION,CGID,IS_ERROR,DOC_TYPE,TEXT
1,10,,2020-01-02,2020-01-02 03:04:05.000006,,Nursing,Report,,,3,"a ""b"",
 c\r\n\\ d "
x2,10,,2020-01-02,,,Nursing,Report,,1,3,text
3,10,,2020-13-02,,,Nursing,Report,,,3,text
1,10,,2020-01-02,2020-01-02 03:04:05.000006,,Nursing,Report,,,3,"a ""b"",
 c\r\n\\ d "
x2,10,,2020-01-02,,,Nursing,Report,,1,3,text
"""
REVERSED = """text,doc_type,is_error,cgid,description,category,store_time,chart_time,chart_date,hadm_id,subject_id,row_id
"",1,,7,Report,ECG,2020-01-02 03:04:05,2020-01-01 00:00:00,2020-01-01,5,11,4
"""
SHORT = """Row_Id,TEXT
5,
6,"😀"
7
8,a,b
,no id
"""


def test_layouts_load_into_one_table(load):
    notes, bad = load(a=WHOLE, b=REVERSED, c=SHORT)
    assert sorted(notes) == [1, 4, 5, 6]
    assert notes[1].text == 'a "b",\n c\r\n\\ d ' and notes[1].chart_time == datetime(2020, 1, 2, 3, 4, 5, 6)
    assert notes[4].text == "" and notes[4].store_time == datetime(2020, 1, 2, 3, 4, 5) and notes[4].chart_date == date(2020, 1, 1)
    assert notes[5].text is None and notes[6].text == "😀" and notes[6].subject_id is None
    fields = "number of fields differs from the header"
    assert bad == [("a.csv.gz", "chart_date is no date", "3"), ("a.csv.gz", "row_id is no bigint", "x2"), ("a.csv.gz", "row_id is no bigint", "x2"),
                   ("c.csv.gz", fields, "7"), ("c.csv.gz", fields, "8"), ("c.csv.gz", "row_id is missing", None)]


def test_loading_again_changes_nothing_and_new_files_add(load):
    first = load(a=WHOLE, c=SHORT)
    assert load() == first
    notes, bad = load(b=REVERSED)
    assert sorted(notes) == [1, 4, 5, 6] and bad == first[1]


def test_a_header_without_the_key_is_refused(load):
    with pytest.raises(ValueError, match="needs the column row_id"):
        load(a="TEXT\nx\n")


def test_an_empty_folder_gives_empty_tables(load):
    assert load(a="") == ({}, [])
