"""Streams over notes that arrive repeatedly.  All notes are made up."""
from notespark.streaming.notes import note_stream, read_results, stream_segment_sections

NOTES = "row_id bigint, doc_type int, text string"


def test_seen_notes_are_kept_with_the_checkpoint(spark, tmp_path):
    refs = spark.createDataFrame([(7, 1, "plan")], "section_id int, doc_type int, heading string")
    source, state = f"file://{tmp_path}/in", f"file://{tmp_path}/state"
    waves = [[(1, 1, "a\nPlan: b"), (1, 1, "a\nPlan: b"), (2, 1, None), (None, 1, "x")], [(1, 1, "a\nPlan: b")], [(2, 1, None), (3, 1, "Plan: c"), (1, 1, "a\nPlan: b")]]
    found = []
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, NOTES).write.mode("append").parquet(source)
        sink = f"file://{tmp_path}/out{i}"  # a new sink each time: what was seen is not looked up there
        stream = note_stream(spark, source, NOTES)
        stream_segment_sections(stream, refs, sink, state, trigger_once=True).awaitTermination()
        found.append(sorted((r.doc_id, r.section_id, r.span_text) for r in read_results(spark, sink).where("section_id is not null").collect()))
    assert found == [[(1, 7, "Plan: b")], [], [(3, 7, "Plan: c")]]
