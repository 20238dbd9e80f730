"""Hard negatives for contrastive training: rows close to an anchor that carry another label.

A negative is useful next to a positive when it scores a bit lower: not so close that it
may be a mislabelled positive, not so far that it teaches nothing.  Each positive
therefore opens a window of scores.

The search runs in two passes over the vectors.  Each task holds its rows and streams
the anchors past them, which lie in files of the shared folder, so neither side has to
fit anywhere whole.  The first pass finds each anchor's positives; the second keeps what
could be among the first negatives of each window.  These few candidates are shuffled by
anchor and sorted by one packed key (anchor, descending score, id), so that a single
reader sees a positive before the negatives of its window and holds only open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from notespark.llm.storage import file_system, shared_folder

SCORES_AT_ONCE = 2_000_000
"""Scores that a task computes at a time; it reads anchors in batches of a size that fits."""
COMPONENTS_AT_ONCE = 4_000_000
"""Components of the rows that a task holds while all anchors pass."""
LEAST = np.iinfo(np.int64).min
PAIRS = "anchor_id long, score long, other_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("other", ">u8")])
"""The packed key; its bytes sort by anchor, then descending score, positives first, then id."""


@dataclass(frozen=True)
class Wanted:
    """Partners of an anchor, and a negative's score in percent of its positive's."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable rows of ``vectors`` with components as whole numbers, ``floor(scale * x)``.

    Scores of whole numbers are exact, whatever the order of additions."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    n = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < n[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def longest(vectors: pa.ListArray) -> int:
    return int(np.diff(np.asarray(vectors.offsets)).max(initial=0))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T``, with floating-point numbers where these hold every sum."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if largest < 2 ** 63:
        return a @ b.T
    raise ValueError("scores of these vectors do not fit 64 bits; use a smaller scale")


def highest(scores: np.ndarray, wanted: np.ndarray, most: int) -> np.ndarray:
    """``wanted`` without all but the ``most`` highest scores of each row; of equal scores the first count."""
    spare = scores.shape[1] - most
    if spare <= 0:
        return wanted
    border = np.partition(np.where(wanted, scores, LEAST), spare, axis=1)[:, spare:spare + 1]
    above, equal = wanted & (scores > border), wanted & (scores == border)
    return above | equal & (np.cumsum(equal, axis=1) <= most - above.sum(axis=1, keepdims=True))


def distinct_rows(rows: pa.Table) -> pa.Table:
    """``rows`` in order of their ids, each repeated row once."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    again = np.flatnonzero(np.append(ids[1:] == ids[:-1], False))
    if not len(again):
        return rows
    seen, kept = set(), np.ones(len(ids), bool)
    for i in np.union1d(again, again + 1).tolist():
        row = ids[i], rows["label"][i].as_py(), tuple(rows["vector"][i].as_py())
        kept[i] = row not in seen
        seen.add(row)
    return rows.filter(pa.array(kept))


Choice = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""(anchors, whether another row has the anchor's label, whether it has a different one, scores) -> which pairs are kept."""


def search(vectors: DataFrame, anchors: str, choose: Choice) -> DataFrame:
    """Pairs of an anchor and another row that ``choose`` keeps of the pairs in a block.

    ``anchors`` is a folder of Parquet files.  Every task reads them in batches."""

    def compare(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = distinct_rows(pa.Table.from_batches(held)).combine_chunks()
        ids, labels, own = (rows[c].chunk(0) for c in ("vec_id", "label", "vector"))
        ids, labels = ids.to_numpy(), labels.to_numpy()
        system, path = file_system(anchors)
        for some in ds.dataset(path, filesystem=system, format="parquet").to_batches(
                batch_size=max(1, SCORES_AT_ONCE // len(ids)), batch_readahead=1, fragment_readahead=1):
            if not len(some):
                continue
            width = max(longest(own), longest(some["vector"]))
            scores = inner_products(matrix(some["vector"], width), matrix(own, width))
            anchor_ids = some["vec_id"].to_numpy()
            same, other = some["label"].to_numpy()[:, None] == labels, anchor_ids[:, None] != ids
            row, column = np.nonzero(choose(some, same & other, ~same & other, scores))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor_ids[row], scores[row, column], ids[column])],
                                             ["anchor_id", "score", "other_id"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(b["vector"].flatten()) for b in held) >= COMPONENTS_AT_ONCE:
                yield from compare(held)
                held = []
        if sum(map(len, held)):
            yield from compare(held)

    return vectors.mapInArrow(blocks, PAIRS)


def packed_key(anchor: str, score: str, negative: int, other: str) -> Column:
    """The fields of ``KEY`` as bytes that sort like them."""
    in_order = lambda c: F.lpad(F.hex(c.bitwiseXOR(F.lit(int(LEAST)))), 16, "0")
    return F.unhex(F.concat(in_order(F.col(anchor)), in_order(F.bitwise_not(score)), F.lit(f"{negative:02d}"), in_order(F.col(other))))


def windows(wanted: Wanted):
    """Reads sorted keys and returns the negatives of every window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, last, opened = None, None, []
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["key"].to_pylist()), KEY)
            plain = [(keys[f] ^ np.uint64(1 << 63)).view(np.int64) for f in ("anchor", "score", "other")]
            out = []
            for a, s, o, negative in zip(plain[0].tolist(), (~plain[1]).tolist(), plain[2].tolist(), keys["negative"].tolist()):
                if a != anchor:
                    anchor, opened = a, []
                if (a, s, o, negative) == last:  # a repeated row that two tasks found
                    continue
                last = a, s, o, negative
                if not negative:
                    opened.append([o, s, 0])
                    continue
                for window in opened:
                    positive, score, n = window
                    if n < wanted.negatives and wanted.low * score <= 100 * s <= wanted.high * score:
                        window[2] += 1
                        out.append((a, positive, n + 1, o, score, s))
            names, kinds = zip(*(f.split() for f in FOUND.split(", ")))
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == "int" else pa.int64())
                                              for c, k in zip(columns, kinds)], list(names))

    return read


def hard_negatives(vectors: DataFrame, is_anchor: Column, wanted: Wanted = Wanted(), scale: int = 256) -> DataFrame:
    """Negatives for each positive of each anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; other columns are not read.  A score is
    the inner product with the anchor after scaling.  An anchor's positives are the rows of
    its label with the highest scores, and a positive's negatives the highest rows of other
    labels whose score lies between ``low`` and ``high`` percent of the positive's; equal
    scores go by the smaller id.  A positive with a negative score has no negatives.

    Rows with a null or non-finite value take no part, an empty table gives no rows,
    repeated rows count once, and an anchor's own id is never its partner.  Of several rows
    with an anchor's id, the smallest is the anchor."""
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale)
    folder = shared_folder(spark)
    anchors = whole_vectors(vectors.where(is_anchor), scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors.select("vec_id", "own.*").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    def positive(some: pa.RecordBatch, same: np.ndarray, different: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return highest(scores, same, wanted.positives)

    order = W.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    found = search(rows, f"{folder}/anchors", positive).distinct().withColumn("place", F.row_number().over(order))
    found.where(F.col("place") <= wanted.positives).drop("place").write.parquet(f"{folder}/positives")
    positives = spark.read.schema(PAIRS).parquet(f"{folder}/positives")
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_set("score")).alias("scores"))
    anchors.join(scores, "vec_id").write.parquet(f"{folder}/windows")

    def negative(some: pa.RecordBatch, same: np.ndarray, different: np.ndarray, scores: np.ndarray) -> np.ndarray:
        kept = np.zeros_like(same)
        for positive_score in matrix(some["scores"], longest(some["scores"])).T[:, :, None]:
            inside = different & (wanted.low * positive_score <= 100 * scores) & (100 * scores <= wanted.high * positive_score)
            kept |= highest(scores, inside, wanted.negatives)
        return kept

    negatives = search(rows, f"{folder}/windows", negative)
    keys = [pairs.select("anchor_id", packed_key("anchor_id", "score", i, "other_id").alias("key"))
            for i, pairs in enumerate([positives, negatives])]
    return keys[0].union(keys[1]).repartition("anchor_id").sortWithinPartitions("key").select("key").mapInArrow(
        windows(wanted), FOUND)
