"""Near copies by SimHash fingerprints, searched with BK-trees.

A fingerprint has a bit set where more than half of a text's word shingles have it
set in their hash.  Texts are linked when their fingerprints differ in at most
``radius`` bits, and linked texts form one component.

Each distinct fingerprint is searched once.  Its 64 bits are cut into
``radius + 2`` blocks: two fingerprints within the radius agree in two blocks at
least, so every link lies in a shard that one pair of equal blocks defines.  A
shard's fingerprints form a BK-tree, in which a child hangs at its Hamming distance
from the parent.  The tree is shared by all searches of its shard, and a search at
distance d from a node follows the edges from d - radius to d + radius only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.components import components
from notespark.llm.storage import table, written

WORDS, RADIUS, SEED = 3, 3, 42
SEARCHED = 1 << 16
"""Searches that walk the trees together; bounds the memory of a task."""


def fingerprint(text: str, words: int = WORDS) -> int:
    """The SimHash of a text's shingles of ``words`` words; 0 if it has no word.

    Words are separated by ASCII white space and lower-cased in A-Z.  Fewer words
    than a shingle needs form one shingle."""
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(found)) - 1:]
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), "<u8", len(last))
    ones = sum(np.unpackbits(hashes[i:i + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 50_000))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (the 64 bits as a long); a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", words) for t in texts], np.uint64).astype(np.int64))

    return docs.withColumn("fingerprint", simhash("text"))


class Forest:
    """BK-trees of many shards in flat arrays; ``shard`` is sorted, and codes differ within a shard."""

    def __init__(self, shard: np.ndarray, code: np.ndarray):
        self.code = code
        first = np.concatenate([[True], shard[1:] != shard[:-1]])
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        new = np.flatnonzero(~first)
        at, edges, nodes = self.root[new], [], []
        while len(new):
            # Of those that meet at one node and distance, the first becomes the child.
            edge = at * 65 + np.bitwise_count(code[new] ^ code[at])
            found, child, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            nodes.append(new[child])
            stays = np.ones(len(new), bool)
            stays[child] = False
            at, new = new[child][which][stays], new[stays]
        self.edges = np.concatenate([*edges, np.zeros(0, np.int64)])
        order = np.argsort(self.edges)
        self.edges, self.nodes = self.edges[order], np.concatenate([*nodes, np.zeros(0, np.int64)])[order].astype(np.int64)

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of entries within ``radius``, in portions."""
        for begin in range(0, len(self.code), SEARCHED):
            who = np.arange(begin, min(begin + SEARCHED, len(self.code)))
            waiting = [(who, self.root[who])]
            while waiting:
                who, node = waiting.pop()
                apart = np.bitwise_count(self.code[who] ^ self.code[node]).astype(np.int64)
                near = (apart <= radius) & (node < who)
                if near.any():
                    yield who[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
                n = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right") - low
                total = np.cumsum(n)
                for a in range(0, int(total[-1]), 8 * SEARCHED) if len(n) else ():
                    place = np.arange(a, min(a + 8 * SEARCHED, int(total[-1])))
                    row = np.searchsorted(total, place, side="right")
                    waiting.append((who[row], self.nodes[low[row] + place - (total[row] - n[row])]))


def join_linked(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The lowest entry that each entry is linked to, directly or through others."""
    label = np.arange(size)
    for a, b in links:
        while True:
            low = np.minimum(label[a], label[b])
            if (label[a] == low).all() and (label[b] == low).all():
                break
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
    return label


def fingerprint_links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(one, other) node pairs that join all fingerprints within ``radius`` of each other.

    ``codes`` has a row for each distinct ``fingerprint`` and its ``node``.  The
    pairs connect exactly what is linked; they are not all the links."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    mask = lambda i: ((1 << cuts[i + 1]) - (1 << cuts[i]) + (1 << 63)) % (1 << 64) - (1 << 63)
    keys = [F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask(a) | mask(b))).alias("bits"))
            for k, (a, b) in enumerate(combinations(range(blocks), 2))]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_shards(batches):
            shard = np.cumsum(np.concatenate([[True], (batch["pair"].to_numpy()[1:] != batch["pair"].to_numpy()[:-1])
                                              | (batch["bits"].to_numpy()[1:] != batch["bits"].to_numpy()[:-1])]))
            held = batch[np.bincount(shard)[shard] > 1]
            if len(held):
                own = shard[held.index.to_numpy()]
                forest = Forest(own, held["fingerprint"].to_numpy().astype(np.uint64))
                label = join_linked(len(held), forest.links(radius))
                node = held["node"].to_numpy()
                linked = label != np.arange(len(held))
                yield pd.DataFrame({"one": node[linked], "other": node[label[linked]]})

    dealt = codes.select("fingerprint", "node", F.explode(F.array(*keys)).alias("key")).select("key.*", "fingerprint", "node")
    return dealt.repartition("pair", "bits").sortWithinPartitions("pair", "bits").mapInPandas(search, "one long, other long")


def whole_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, so that no shard is spread over two frames."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = batch.iloc[-1]
        tail = (batch["pair"] == last["pair"]) & (batch["bits"] == last["bits"])
        if tail.all() and held and (held[-1].iloc[-1][["pair", "bits"]] == last[["pair", "bits"]]).all():
            held.append(batch)
            continue
        yield pd.concat([*held, batch[~tail]], ignore_index=True)
        held = [batch[tail]]
    if held:
        yield pd.concat(held, ignore_index=True)


def near_copies(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a row is linked to, directly
    or through others, itself included.  Texts without a word share fingerprint 0."""
    own = written(with_fingerprint(docs.select(F.col("doc_id").cast("long"), "text"), words).drop("text"))
    codes = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = components(fingerprint_links(codes, radius))
    known = codes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and components of all ``documents``."""
    return near_copies(table(spark, folder, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component: the one with the smallest ``doc_id``.

    Of rows with equal ids one stays, and a row without an id only if its whole
    component has none."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    kept = groups.join(rows.select("row", place.alias("place")), "row").groupBy("component_id").agg(F.min("place").alias("place"))
    return rows.join(kept.select("place.row"), "row", "left_semi").select("doc.*")
