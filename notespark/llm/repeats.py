"""Removal of long strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes that also starts anywhere else is found by refining
groups of suffixes, in shards that need no knowledge of each other:

1. Texts are cut into overlapping pieces.  A piece holds the strings that share an
   anchor, the smallest hashed 16-byte gram inside them.  Equal strings have equal
   anchors, so they always meet in the same shard, and an anchor that occurs once
   rules its strings out without a look at the text.
2. Equal pieces are counted and compared once.
3. A shard groups the suffixes of its pieces by their beginnings.  Suffixes are read in
   25-byte blocks.  Each round sorts those that are still together by a hash of their group
   and their next block, which lengthens the known common beginning by one block;
   suffixes that stand alone leave.  After eight rounds the groups that are left hold
   the strings that occur more than once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.storage import table, written
from notespark.llm.token_ids import slices

LENGTH = 200
GRAM = 16
ROUNDS = 8
BLOCK = LENGTH // ROUNDS
SLICE_BYTES = 2_000_000
SHARD_BYTES = 4_000_000
COMMON_ANCHOR = 20_000
"""An anchor with more different pieces is spread over shards, one string at a time."""
PLACE = np.uint64((1 << 28) - 1)
PRIME = 0x9E3779B97F4A7C15
PIECES = "key long, anchor long, content long, start int, size int"


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    grow = lambda x: np.multiply.accumulate(np.append(np.uint64(1), np.full(size, x, np.uint64)))
    return grow(PRIME), grow(pow(PRIME, -1, 1 << 64))


class Hashes:
    """Hashes of any stretch of a byte buffer."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        self.up, self.down = powers(size)
        self.total = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.total[ends] - self.total[starts]) * self.down[starts]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each stretch of ``width`` values."""
    padded = np.concatenate([x, np.full(-len(x) % width, x.max())]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, anchor, content, start, size) of the pieces of some texts.

    A piece starts at ``start`` and holds the ``size`` strings that begin from there on."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    limits = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least = sliding_least(grams & ~PLACE | at.astype(np.uint64), LENGTH - GRAM + 1)
    inside = np.zeros(n, bool)  # strings that do not run over the end of a text
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        inside[a:max(b - LENGTH + 1, a)] = True
    new = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
    text_start = np.zeros(n + 1, bool)
    text_start[limits[limits <= n]] = True
    starts = np.flatnonzero(inside & (new | text_start[:-1]))
    stops = np.append(starts[1:], n)
    # A piece also ends where its text does.
    text = np.searchsorted(limits, starts, side="right") - 1
    stops = np.minimum(stops, limits[text + 1] - LENGTH + 1)
    anchors = grams[(least[starts] & PLACE).astype(np.int64)]
    content = hashes.of(starts, stops + LENGTH - 1)
    return text, anchors.view(np.int64), content.view(np.int64), starts - limits[text], stops - starts


def repeated_strings(strings: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, from, to): ranges of string starts in pieces that occur more than once.

    ``strings`` are distinct pieces and ``counts`` say how often each occurs."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(strings)), sizes)
    left = ends[piece] - np.arange(len(data))
    # The transform's symbols: the block at each place where a whole one fits.
    suffix = np.flatnonzero(left >= BLOCK)
    symbol = np.zeros(len(data), np.uint64)
    symbol[suffix] = Hashes(data).of(suffix, suffix + BLOCK)
    interval = np.zeros(len(data) + BLOCK, np.uint64)
    open_ = np.zeros(len(data) + BLOCK, bool)
    for depth in range(ROUNDS):
        if depth:
            suffix = suffix - BLOCK  # the suffixes one block longer than those still together
            suffix = suffix[suffix >= 0]
            # None runs on into the next piece.
            suffix = suffix[open_[suffix] & (left[suffix] >= BLOCK * (depth + 1))]
        # Refine the merged order by the preceding block, then by the order so far.
        key = (symbol[suffix] ^ interval[suffix + BLOCK] * np.uint64(PRIME)) if depth else symbol[suffix]
        order = np.argsort(key)
        ranked = key[order]
        change = np.append(True, ranked[1:] != ranked[:-1]) if len(ranked) else np.zeros(0, bool)
        together = ~(change & np.append(change[1:], True)) if len(ranked) else change
        number = np.cumsum(change).astype(np.uint64)
        suffix, number = suffix[order[together]], number[together]
        if not depth:
            open_[suffix] = True
        interval[:] = 0
        interval[suffix] = number + np.uint64(1)
    repeated = np.zeros(len(data) + 1, bool)
    repeated[suffix] = True
    repeated[:-1] |= counts[piece] > 1  # the whole piece occurs elsewhere
    repeated[:-1] &= left >= LENGTH
    edge = np.flatnonzero(np.diff(np.append(False, repeated).astype(np.int8)))
    first, last = edge[::2], edge[1::2]
    own = piece[first]
    return own, first - (ends - sizes)[own], last - (ends - sizes)[own]


def text_pieces(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in slices(batch["text"], SLICE_BYTES):
                keys = batch["key"].slice(start, n).to_numpy()
                text, *rest = pieces([t.encode() for t in batch["text"].slice(start, n).to_pylist()])
                columns = [keys[text], *rest[:2], *(x.astype(np.int32) for x in rest[2:])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "anchor", "content", "start", "size"])

    return docs.mapInArrow(cut, PIECES)


def compare_pieces(strings: DataFrame) -> DataFrame:
    """(content, low, high) of repeated strings, from pieces that are sorted by anchor.

    ``shift`` is where in its piece a string begins that was sent alone."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        """Whole anchors, together about ``SHARD_BYTES``."""
        held, size = {k: [] for k in ("anchor", "content", "n", "shift", "string")}, 0
        for batch in batches:
            for row in zip(*(batch[k].to_pylist() for k in held)):
                if size >= SHARD_BYTES and row[0] != held["anchor"][-1]:
                    yield held
                    held, size = {k: [] for k in held}, 0
                for column, x in zip(held.values(), row):
                    column.append(x)
                size += len(row[-1])
        if size:
            yield held

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            piece, low, high = repeated_strings(shard["string"], np.array(shard["n"]))
            content = np.array(shard["content"], np.int64)[piece]
            shift = np.array(shard["shift"], np.int32)[piece]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in (
                (content, np.int64), (low + shift, np.int32), (high + shift, np.int32))],
                                             ["content", "low", "high"])

    return strings.mapInArrow(merge, "content long, low int, high int")


def remove_repeats(docs: DataFrame, common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """``docs`` with ``kept`` (the bytes of ``text`` without repeated strings), ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if any string of 200 bytes that covers it also starts elsewhere, in
    the same text or another; strings are judged on the input.  A null text counts
    as empty, shorter texts stay whole, and all rows of equal texts lose them."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("key", F.xxhash64("doc_id", "text"))
    found = written(text_pieces(docs.select("key", "text")))
    # Written, so that the join can split an anchor with very many pieces.
    twice = written(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    found = written(found.join(twice, "anchor"))
    # The text of each distinct piece is taken from one of its places.
    distinct = written(found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("at")))
    common = written(distinct.groupBy("anchor").agg(F.count("*").alias("pieces")).where(
        F.col("pieces") > common_anchor).select("anchor", F.lit(True).alias("common")))
    wanted = distinct.join(common, "anchor", "left").groupBy("at.key").agg(
        F.collect_list(F.struct("anchor", "content", "n", "at.start", "at.size", "common")).alias("pieces"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for text, own in zip(*(batch[k].slice(at, 500).to_pylist() for k in ("text", "pieces"))):
                    text = text.encode()
                    for p in own:
                        string = text[p["start"]:p["start"] + p["size"] + LENGTH - 1]
                        if p["common"]:
                            alone = [string[i:i + LENGTH] for i in range(p["size"])]
                            rows += [(xxh64_intdigest(x) - (1 << 63), p["content"], p["n"], i, x) for i, x in enumerate(alone)]
                        else:
                            rows.append((p["anchor"], p["content"], p["n"], 0, string))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["anchor", "content", "n", "shift", "string"])

    strings = docs.select("key", "text").join(wanted, "key").select("text", "pieces").mapInArrow(
        take, "anchor long, content long, n long, shift long, string binary")
    ranges = written(compare_pieces(strings.repartition("anchor").sortWithinPartitions("anchor")))
    spans = found.join(ranges.distinct(), "content").select(
        "key", F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).alias("span"))
    spans = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    kept = [c for c in docs.columns if c not in ("key", "text", "kept", "n_bytes", "n_removed", "n_spans")]

    @F.pandas_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t.encode(), s) for t, s in zip(texts, spans)],
                            columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(spans, "key", "left").select(*kept, remove("text", "spans").alias("r")).select(*kept, "r.*")


def without(text: bytes, spans) -> tuple[bytes, int, int, int]:
    """(remaining bytes, length, removed bytes, removed runs)."""
    out, at, removed, runs = [], 0, 0, 0
    for low, high in sorted((s["low"], s["high"] + LENGTH - 1) for s in (spans if spans is not None else ())):
        if low > at or not runs:
            out.append(text[at:low])
            runs += 1
            at = low
        if high > at:
            removed += high - at
            at = high
    return b"".join([*out, text[at:]]), len(text), removed, runs


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings from all ``documents`` and describe what remains."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
