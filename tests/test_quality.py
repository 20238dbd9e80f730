"""Detected spans against reviewed ones, compared character by character."""
import random

from notespark.plans.quality import detection_quality

SPANS = "doc_id bigint, label string, span_begin int, span_end int"


def counted(reviewed, detected):
    chars = lambda rows: {(d, i) for d, _, a, b in rows for i in range(a, b)}
    seen, known, out = chars(detected), chars(reviewed), {}
    for label in {r[1] for r in reviewed + detected}:
        mine, theirs = ([r for r in rows if r[1] == label] for rows in (reviewed, detected))
        covered = sum(chars([r]) <= seen for r in mine)
        out[label] = (len(mine), sum(r in detected for r in mine), covered, sum(not chars([r]) & seen for r in mine),
                      len(theirs), sum(not chars([r]) & known for r in theirs), covered / len(mine) if mine else None)
    return out


def test_counts_equal_those_of_single_characters(spark):
    rng = random.Random(5)
    def spans(n, labels):
        starts = [(rng.randrange(4), rng.choice(labels), rng.randrange(60)) for _ in range(n)]
        return [(d, label, a, a + rng.randint(1, 6)) for d, label, a in starts]
    reviewed = spans(60, "ABC") + [(9, "A", 0, 4), (9, "A", 0, 4), (9, "B", 4, 8), (9, "A", 10, 14)]
    detected = spans(40, "ABD") + [(9, "A", 0, 4), (9, "D", 8, 10), (9, "D", 10, 12), (9, "D", 12, 14), (8, "A", 1, 2)]
    for a, b in ((reviewed, detected), (reviewed, []), ([], detected)):
        rows = detection_quality(spark.createDataFrame(a, SPANS), spark.createDataFrame(b, SPANS)).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == counted(a, b)
