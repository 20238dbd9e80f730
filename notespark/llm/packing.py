"""Best-fit packing of token pieces into sequences of a fixed capacity.

Pieces of equal length are interchangeable, so the plan needs only the number of
pieces of each length: at most ``capacity`` counts, whatever the size of the
corpus.  The planner first fills sequences exactly.  For a piece it looks the gap
up among single lengths, sums of two and sums of three that are still available,
and uses a combination as often as its counts allow.  What no combination fills
is packed best fit.  Spark then ranks the pieces within their length and each
finds its place from its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from notespark.llm.storage import table, written
from notespark.llm.token_ids import encoder, slices, tokenizer_path

CAPACITY = 2048
RANK_GROUPS = 1024
"""Pieces of one length are ranked in this many groups, so a common length is no hot key."""
CACHED_PIECES = 300_000
"""Text pieces whose ids a worker keeps; packing shares its workers with the steps around it."""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every text: its ids, then ``end_id``, cut only beyond ``capacity``.

    The first piece of a cut document takes the remainder.  A null or empty text
    gives one piece with the end id alone.  ``keep_ids`` adds the column ``ids``, the piece's
    ids as little-endian 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = encoder(vocabulary, CACHED_PIECES)
        for batch in batches:
            for first, n in slices(batch["text"]):
                some = batch.slice(first, n)
                ids, offsets = shared.encode(some["text"])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(n + 1)
                rows = []
                for doc, a, b in zip(some["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    ends = range((b - a - 1) % capacity + 1, b - a + 1, capacity)
                    begin = 0
                    for k, end in enumerate(ends):
                        own = ids[a + begin:a + end]
                        rows.append((doc, k, begin, end - begin, zlib.crc32(own), *[own.tobytes()] * keep_ids))
                        begin = end
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def complement(left: np.ndarray, gap: int, most: int = 3) -> list[int] | None:
    """Up to ``most`` available lengths whose sum is ``gap``."""
    if gap and left[gap]:
        return [gap]
    if most == 1:
        return None
    short = np.arange(1, gap // 2 + 1)
    fits = short[(left[short] > 0) & (left[gap - short] > (short == gap - short))]
    if len(fits):
        return [gap - int(fits[0]), int(fits[0])]
    if most == 3:
        for longest in np.flatnonzero(left[:max(gap - 1, 0)])[::-1].tolist():
            if 3 * longest < gap:
                break
            left[longest] -= 1
            pair = complement(left, gap - longest, 2)
            left[longest] += 1
            if pair:
                return [longest, *pair]
    return None


def plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Sequences that hold ``counts[n]`` pieces of each length n; the last index is the capacity.

    Returns patterns: (number of sequences, {length: pieces of it in each})."""
    capacity, left = len(counts) - 1, np.array(counts, np.int64)
    patterns: list[tuple[int, dict[int, int]]] = []

    def use(lengths: dict[int, int]) -> None:
        n = min(int(left[x]) // k for x, k in lengths.items())
        for x, k in lengths.items():
            left[x] -= n * k
        patterns.append((n, lengths))

    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1  # the piece itself is not there to fill its own gap
            fill = complement(left, capacity - length) if length < capacity else []
            left[length] += 1
            if fill is None:
                break
            use({x: [length, *fill].count(x) for x in [length, *fill]})
    while left.any():
        lengths: dict[int, int] = {}
        gap, most = capacity, capacity
        while len(fits := np.flatnonzero(left[:min(gap, most) + 1])):
            best = int(fits[-1])
            lengths[best] = min(int(left[best]), gap // best)
            gap, most = gap - best * lengths[best], best - 1
        use(lengths)
    return patterns


def runs(patterns: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """Which ranks of each length go where: one row per length of a pattern."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for n, lengths in patterns:
        offset = 0
        for length, k in lengths.items():
            rows.append((length, used.get(length, 0), k, sequence, offset))
            used[length] = used.get(length, 0) + n * k
            offset += length * k
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``capacity``, none has a gap.

    Needs the columns ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and reads
    ``pieces`` twice, so pass a written table.  No pieces give no rows."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("rank_group", group)
    sizes = grouped.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("rank_group")) - F.col("n")
    sizes = written(sizes.select("length", "rank_group", "n", before.alias("before")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row a length
        counts[row["length"]] = row["n"]
    where = runs(plan(counts))
    key = (where["length"].to_numpy() << 48) + where["rank"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = np.searchsorted(key, (batch["length"].to_numpy() << 48) + batch["rank"].to_numpy(), side="right") - 1
            own = where.iloc[run].reset_index(drop=True)
            nth = batch["rank"] - own["rank"]
            yield batch.drop(columns="rank").assign(
                sequence_id=own["sequence"] + nth // own["each"],
                offset=own["offset"] + nth % own["each"] * batch["length"])

    local = F.row_number().over(W.partitionBy("length", "rank_group").orderBy("doc_id", "piece")) - 1
    ranked = (grouped.withColumn("local", local).join(sizes.drop("n"), ["length", "rank_group"])
              .select(*pieces.columns, (F.col("before") + F.col("local")).alias("rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` of a table folder into sequences of 2048 tokens."""
    return pack_texts(table(spark, folder, "documents"))


def pack_texts(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack the texts of ``docs``; each document ends with id 0.

    ``keep_ids`` adds the ids themselves, as in ``cut_pieces``; a sequence is then the
    ``ids`` of its pieces in order of ``offset``.  Rows with equal or null ids are packed
    like any others, and an empty table gives no rows."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    return pack(written(cut_pieces(docs, vocabulary, end_id=0, keep_ids=keep_ids)))
