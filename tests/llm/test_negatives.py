import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from notespark.llm import hard_negatives as h
from notespark.llm.hard_negatives import Wanted, hard_negatives, highest, inner_products

SCHEMA = "vec_id long, label int, embedding array<float>, score string, key int"


def brute_force(rows, is_anchor, wanted, scale=256):
    """Every pair, one by one."""
    known = {(i, label, tuple(int(np.floor(np.float64(np.float32(x)) * scale)) for x in v)) for i, label, v, *_ in rows
             if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    anchors = {}
    for row in sorted(known, reverse=True):
        if is_anchor(row[0]):
            anchors[row[0]] = row
    out = set()
    for a, label, v in anchors.values():
        others = sorted({(-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in known if i != a})
        for score, positive, _ in [o for o in others if o[2]][:wanted.positives]:
            fits = [o for o in others if not o[2] and wanted.low * -score <= 100 * -o[0] <= wanted.high * -score]
            out |= {(a, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits[:wanted.negatives], 1)}
    return out


@pytest.fixture
def rows():
    pick = random.Random(3)
    rows = [(i, pick.randrange(3), [pick.choice([-0.5, 0.0, 0.1, 0.25, 1.0]) for _ in range(5)], "x", 1) for i in range(400)]
    odd = [(None, 1, [1.0], "x", 1), (401, None, [1.0], "x", 1), (402, 1, None, "x", 1), (403, 1, [1.0, None], "x", 1),
           (404, 1, [float("nan")], "x", 1), (405, 1, [float("-inf")], "x", 1), (406, 2, [], "x", 1), (410, 2, [1.0, 1.0], "x", 1),
           (420, 1, [-1.0] * 5, "x", 1), (-10, 0, [0.5] * 5, "x", 1),
           (10, 0, [0.3] * 5, "x", 1)]
    return rows + odd + rows[:60]


def test_negatives_equal_those_of_all_pairs(spark, rows):
    wanted = Wanted(positives=4, negatives=3)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, wanted).collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == brute_force(rows, lambda i: i % 10 == 0, wanted)


def test_one_label_for_all_rows_and_no_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(table.withColumn("label", F.lit(1)), F.lit(True)).count() == 0
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0


def test_the_first_of_equal_scores_count():
    scores = np.array([[5, 7, 5, 5, 9], [1, 1, 1, 1, 1]])
    wanted = np.array([[True] * 4 + [False], [False] * 4 + [True]])
    assert highest(scores, wanted, 2).tolist() == [[True, True, False, False, False], [False] * 4 + [True]]


def test_scores_are_exact_or_refused():
    big = np.array([[2 ** 30 + 1, 3]])
    assert inner_products(big, big).tolist() == [[(2 ** 30 + 1) ** 2 + 9]]
    with pytest.raises(ValueError):
        inner_products(big * 2 ** 10, big)


def test_keys_sort_by_anchor_then_falling_score(spark):
    rows = [(a, s, o) for a in (-5, 0, 7) for s in (-2 ** 40, -1, 0, 3) for o in (-1, 0, 2 ** 40)]
    frame = spark.createDataFrame(rows, h.PAIRS).select("*", h.packed_key("anchor_id", "score", 1, "other_id").alias("key"))
    assert [tuple(r)[:3] for r in frame.orderBy("key").collect()] == sorted(rows, key=lambda r: (r[0], -r[1], r[2]))
