"""Benchmark items in documents, copied or paraphrased.

An item counts when the words of the whole item follow each other in a stretch of
the document often enough: the longest common subsequence decides.  If it is only
partly there, as in a paraphrase, the item's last words, its answer, must be there
as well.

Comparing every item with every stretch would take too long, so each item is listed
under its rarest words.  It lists so many of them that a stretch which counts must
hold several (``WordLists``).  Only such stretches are compared, and none that
counts is passed over, whatever the length of the item.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.storage import table
from notespark.llm.token_ids import slices

BENCHMARK_BYTES = 2_000_000
"""Items are broadcast in parts of about this much text; larger benchmarks take several runs over the documents."""
COPIED, PARAPHRASED, ANSWER_WORDS, ANSWER_SHARE = 0.8, 0.55, 5, 0.6
"""Shares of an item's words, in order, that count alone or with its answer."""
APART = 16
"""Other words that may stand before and after an item's words, or between them; fewer for items shorter than this."""
SLICE_BYTES = 1_000_000
FOUND = "doc_id long, item_id long, similarity double, first_word long"


class Words:
    """Splits texts into words and hashes them, all texts of a batch at once."""

    def __init__(self) -> None:
        byte = np.arange(256)
        self.lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64)
        # Letters, digits and all bytes of other scripts make words.
        self.inside = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
        self.power = np.multiply.accumulate(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word, offsets: text i has words[offsets[i]:offsets[i + 1]])."""
        texts = texts.fill_null("").cast(pa.large_binary())
        limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0]:limits[-1]]
        limits = limits - limits[0]
        inside = self.inside[data]
        first = np.zeros(len(data) + 1, bool)
        first[limits] = True  # a text ends a word
        starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
        ends = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False))) + 1
        begun = np.zeros(len(data), np.int64)
        begun[starts] = starts
        place = np.arange(len(data)) - np.maximum.accumulate(begun)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.lower[data] + np.uint64(1)) * self.power[place % 4096])])
        words = total[ends] - total[starts]
        words = (words ^ words >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return words, np.searchsorted(starts, limits)


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, a bit per word of ``item``."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        if word in where:
            hit = row & where[word]
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def fewest_words(length: int) -> int:
    """Words that must be there, in order, for an item of ``length`` words to count.

    An item no longer than an answer has no other part to paraphrase: it must be copied."""
    share = PARAPHRASED if length > ANSWER_WORDS else COPIED
    return next(n for n in range(1, length + 1) if n / length >= share)


def stretch_words(length: int) -> int:
    """Words of a document among which those of an item of ``length`` words are looked for.

    A few common words follow each other by chance if they may stand far apart, so
    the words of short items must stand closer together."""
    return length + 2 * min(APART, length * length // APART)


def leaked_share(item: list[int], text: list[int]) -> float:
    """Share of the item's words that ``text`` has in order; 0 if that is too little to count."""
    n = common_words(item, text)
    if n < fewest_words(len(item)):
        return 0.0
    answer = item[-ANSWER_WORDS:]
    counts = n / len(item) >= COPIED or common_words(answer, text) >= ANSWER_SHARE * len(answer)
    return n / len(item) if counts else 0.0


def best_stretch(item: list[int], text: list[int]) -> tuple[float, int]:
    """Largest leaked share of any stretch of ``text``, and the stretch's first word."""
    there, fewest, size = set(item), fewest_words(len(item)), stretch_words(len(item))
    own = [i for i, word in enumerate(text) if word in there]
    best = 0.0, 0
    for k, first in enumerate(own):
        end = bisect_left(own, first + size)
        if end - k >= fewest:
            share = leaked_share(item, [text[i] for i in own[k:end]])
            if share > best[0]:
                best = share, first
            if share == 1:
                break
    return best


class WordLists:
    """Items by their rarest words.

    Of an item's n words, m must be in a stretch for it to count.  The item is listed
    under all but its m - t most common words, so t of the m are listed ones."""

    def __init__(self, items: list[np.ndarray]) -> None:
        own = [np.unique(item) for item in items]
        self.words, n_items = np.unique(np.concatenate(own), return_counts=True)
        fewest = np.array([fewest_words(len(item)) for item in items])
        self.hits = np.minimum(fewest, np.maximum(4, fewest // 4))
        self.size = np.array([stretch_words(len(item)) for item in items])
        listed = []
        for item, m, t in zip(items, fewest, self.hits):
            place = np.searchsorted(self.words, item)
            listed.append(np.unique(place[np.argsort(n_items[place], kind="stable")][:len(item) - m + t]))
        place, item = np.concatenate(listed), np.repeat(np.arange(len(items)), [len(x) for x in listed])
        self.items = item[np.argsort(place, kind="stable")]
        self.starts = np.searchsorted(np.sort(place), np.arange(len(self.words) + 1))
        self.known = np.zeros(1 << 20, bool)  # by the first bits of a word; most other words end here
        self.known[self.words[np.diff(self.starts) > 0] >> np.uint64(44)] = True

    def regions(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, end) of all places that hold enough listed words of an item."""
        at = np.flatnonzero(self.known[words >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        same = self.words[place] == words[at]
        at, place = at[same], place[same]
        n = self.starts[place + 1] - self.starts[place]
        row = np.repeat(np.arange(len(at)), n)
        item = self.items[np.arange(len(row)) + (self.starts[place] - np.cumsum(n) + n)[row]]
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[row[order]]
        text = np.searchsorted(offsets, at, side="right") - 1
        last = np.arange(len(at)) + self.hits[item] - 1
        whole = np.flatnonzero(last < len(at))
        last = last[whole]
        near = whole[(item[last] == item[whole]) & (text[last] == text[whole]) & (at[last] - at[whole] < self.size[item[whole]])]
        item, text, at = item[near], text[near], at[near]
        # Words that are not listed can come first, so a region begins before the listed ones.
        low = np.maximum(at - self.size[item] + 1, offsets[text])
        high = np.minimum(at + self.size[item], offsets[text + 1])
        new = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (low[1:] > high[:-1])])[:len(at)])
        ends = np.append(new, len(at))[1:] - 1
        return zip(text[new].tolist(), item[new].tolist(), low[new].tolist(), high[ends].tolist())


def item_parts(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items with their word lists, in parts of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = -(-size // BENCHMARK_BYTES)
    for run in range(runs):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(runs)) == run).select("item_id", "text").toPandas()
        words, offsets = Words().of(pa.array(part["text"], pa.string()))
        items = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        kept = [i for i, w in enumerate(items) if len(w)]
        items, ids = [items[i] for i in kept], part["item_id"].iloc[kept].tolist()
        if items:
            yield benchmark.sparkSession.sparkContext.broadcast((WordLists(items), [item.tolist() for item in items], ids))


def leaks_of(texts: pa.Array, part: Broadcast) -> Iterator[tuple[int, int, float, int]]:
    """(text, item_id, similarity, first word) of every item that a text holds, at its best place."""
    lists, items, ids = part.value
    hasher = Words()
    for start, n in slices(texts, SLICE_BYTES):
        words, offsets = hasher.of(texts.slice(start, n))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for i, k, low, high in lists.regions(words, offsets):
            share, first = best_stretch(items[k], words[low:high].tolist())
            if share > best.get((i, k), (0, 0))[0]:
                best[i, k] = share, low + first - int(offsets[i])
        yield from ((start + i, ids[k], share, first) for (i, k), (share, first) in best.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): which documents hold which benchmark items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  A null or
    wordless text matches nothing, and empty tables give no rows.  Of repeated
    items each row is found.  ``similarity`` is the share of the item's words found in
    order, ``first_word`` where they begin in the document."""

    def search(part: Broadcast) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(batch["doc_id"][row].as_py(), *rest) for row, *rest in leaks_of(batch["text"], part)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [f.split()[0] for f in FOUND.split(", ")])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, FOUND)

    found = [search(part) for part in item_parts(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], FOUND)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all ``documents``."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Each row is judged by its own text, whatever its id, so rows with null or repeated
    ids are safe.  Null and empty texts stay, and so do all rows where the benchmark is empty."""

    def keep(part: Broadcast):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in leaks_of(batch["text"], part)]] = False
                yield batch.filter(pa.array(clean))

        return rows

    for part in item_parts(benchmark):
        docs = docs.mapInArrow(keep(part), docs.schema)
    return docs
