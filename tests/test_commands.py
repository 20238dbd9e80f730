"""The jobs as commands.  Notes, names and numbers are made up."""
import os
import subprocess
import sys

import pytest
from notespark.plans.jobs import sections_delivery_job


@pytest.fixture
def refs(tmp_path):
    (tmp_path / "refs.csv").write_text("HEADING,SECTION_ID,DOC_TYPE\nPlan,7,1\nplan,8,2\n")
    return str(tmp_path / "refs.csv")


def test_a_failed_command_has_a_status(tmp_path, refs):
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    command = [sys.executable, "-m", "notespark.cli", "sections_csv", str(tmp_path / "s"), str(tmp_path / "o"), str(tmp_path / "none.csv"), "2",
               "--section-refs", refs]
    assert subprocess.run(command, cwd=top, capture_output=True).returncode != 0 and not (tmp_path / "o").exists()


def test_parts_are_kept_beside_the_file(spark, tmp_path):
    notes = spark.createDataFrame([(i, 1, f"{i}\nplan: b\nplan: c") for i in range(900)], "row_id bigint, doc_type int, text string")
    refs = spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string")
    deliver = lambda rows, **more: sections_delivery_job(
        spark, rows, refs, str(tmp_path / "stage"), str(tmp_path / "all.csv"), str(tmp_path / "parts"), 8, **more).collect()
    rows = deliver(notes)
    parts = sorted((tmp_path / "parts").glob("part-*"))
    assert len(parts) == 8 and b"".join(p.read_bytes() for p in parts) == (tmp_path / "all.csv").read_bytes()
    by_part = [{r.doc_id for r in rows if r.part_no == k} for k in range(8)]
    assert sum(map(len, by_part)) == 900 and all(56 <= len(p) <= 225 for p in by_part)
    with pytest.raises(FileExistsError):
        deliver(notes)
    assert {r.doc_id for r in deliver(notes.where("row_id < 10"), overwrite=True)} == set(range(10))
    assert (tmp_path / "all.csv").read_text().startswith("0,0,,0,2,")
