"""Secret scans: fixed patterns, and a linear-chain conditional random field for what they miss.

Tokens are runs of letters and digits.  The field tags each as the beginning of a
secret, inside one, or outside.  It scores a token by its shape, the tokens beside
it, the characters between them and how much of the text looks machine-made, and
it finds the best tags of a whole text by the Viterbi algorithm.

It is trained on the Spark driver from a bounded sample of documents
(``TRAINING_DOCS``), labelled by the patterns; executors turn those documents into
feature windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.storage import table

# The patterns by kind, in the order in which equal starts are listed, with the fewest characters of a match.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
LEARNED = "learned"
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

TRAINING_DOCS = 4000
"""Documents that the field is trained on, at most."""
WINDOW = 16
"""Tokens of a training window."""
WORDS = 1 << 12
"""Buckets for the words beside a token."""
SHAPES = 1 << 10
FEATURES = SHAPES + 2 * WORDS + 2 * 256 + 8
PER_TOKEN = 6


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order of the kind, end, kind) of the pattern matches; for an assignment, of its value and name."""
    found = []
    for order, (kind, (pattern, group, fewest)) in enumerate(PATTERNS.items()):
        # A run of hex digits that is too short can be skipped by the search itself.
        search = HEX_RUN if kind == "hex" else pattern
        for m in search.finditer(text):
            if m.end(group) - m.start(group) >= fewest:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


HEX_RUN = re.compile(r"[0-9a-f]{16,}")


class Tokens:
    """Tokens of a text with the features that the field scores."""

    def __init__(self) -> None:
        # Character classes: 0 other, 1 lower case, 2 upper case, 3 digit.
        self.kind = np.fromiter((1 if c.islower() else 2 if c.isalpha() else 3 if "0" <= c <= "9" else 0
                                 for c in map(chr, range(0x110000))), np.uint8, 0x110000)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, features): a row of ``PER_TOKEN`` feature numbers for each token."""
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.kind[code]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], kind > 0, [0]]).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        if not len(starts):
            return starts, ends, np.zeros((0, PER_TOKEN), np.int32)
        digits = self._within(kind == 3, starts, ends)
        upper = self._within(kind == 2, starts, ends)
        turns = self._within(np.concatenate([[False], (kind[1:] == 3) != (kind[:-1] == 3)]), starts + 1, ends)
        length = ends - starts
        hexes = self._within((kind == 3) | ((code >= 97) & (code <= 102)), starts, ends) == length
        size = np.minimum(np.log2(length).astype(np.int64) * 2 + (length % 2), 7 * 2 + 1) >> 1
        part = lambda n: np.where(n == 0, 0, np.where(n == length, 3, np.where(2 * n > length, 2, 1)))
        shape = ((size * 4 + part(digits)) * 4 + part(upper)) * 4 + np.minimum(turns, 3)
        shape = shape * 2 + hexes
        mixed = np.concatenate([np.zeros(1, np.uint32), np.cumsum((code | 32) * np.uint32(2654435761) + 1, dtype=np.uint32)])
        word = ((mixed[ends] - mixed[starts]) * np.uint32(2246822519) >> 20).astype(np.int64)
        before, after = np.roll(word, 1), np.roll(word, -1)
        before[0] = after[-1] = 0
        # The characters right before and after the token.
        padded = np.concatenate([[32], np.minimum(code, 255), [32]])
        made = min(7, int(16 * np.count_nonzero((digits > 0) & (upper + digits < length) & (length > 7)) / len(length)))
        first = np.cumsum([0, SHAPES, WORDS, WORDS, 256, 256])
        features = np.stack([shape, before, after, padded[starts], padded[ends + 1], np.full(len(starts), made)], 1)
        return starts, ends, (features + first).astype(np.int32)

    @staticmethod
    def _within(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[np.maximum(ends, starts)] - total[starts]


def tags_of(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """The tag of each token, given the secrets' spans."""
    tags = np.zeros(len(starts), np.int8)
    for a, b in spans:
        first, last = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)
        tags[first:last] = INSIDE
        tags[first:first + (last > first)] = BEGIN
    return tags


class ConditionalField:
    """Weights of features and of neighbouring tags, with training and decoding."""

    def __init__(self) -> None:
        self.emit = np.zeros((FEATURES, 3))
        self.move = np.zeros((3, 3))
        self.move[OUTSIDE, INSIDE] = -1e4  # a secret begins before it goes on

    def fit(self, features: np.ndarray, tags: np.ndarray, steps: int = 80, rate: float = 0.3, penalty: float = 1e-4) -> None:
        """Maximise the likelihood of ``tags`` [windows, tokens] by gradient steps of adaptive size."""
        n, size = tags.shape
        if not n:
            self.emit[:, OUTSIDE] = 1  # nothing learned, nothing found
            return
        rows = np.arange(n)
        truth = np.eye(3)[tags]
        flat = features.reshape(-1, PER_TOKEN)
        squares, moved = np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)
        for _ in range(steps):
            score = self.emit[features].sum(2)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for i in range(1, size):
                ahead[:, i] = score[:, i] + _log_sum(ahead[:, i - 1, :, None] + self.move, 1)
                j = size - 1 - i
                back[:, j] = _log_sum(self.move + (score[:, j + 1] + back[:, j + 1])[:, None, :], 2)
            total = _log_sum(ahead[:, -1], 1)
            wrong = np.exp(ahead + back - total[:, None, None]) - truth
            gradient = np.stack([np.bincount(flat.ravel(), np.repeat(wrong[:, :, k].ravel(), PER_TOKEN), FEATURES)
                                 for k in range(3)], 1) / n + penalty * self.emit
            pairs = np.zeros((3, 3))
            for i in range(1, size):
                joint = ahead[:, i - 1, :, None] + self.move + (score[:, i] + back[:, i])[:, None, :]
                pairs += np.exp(joint - total[:, None, None]).sum(0)
                np.add.at(pairs, (tags[rows, i - 1], tags[rows, i]), -1)
            pairs[OUTSIDE, INSIDE] = 0
            squares += gradient ** 2
            moved += (pairs / n) ** 2
            self.emit -= rate * gradient / np.sqrt(squares)
            self.move -= rate * pairs / n / np.sqrt(moved)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tags of one text.

        Where a token scores so much better outside that no gain from the tags beside
        it could outweigh this, it is outside in every best path.  The search then
        runs over the tokens between such places only, with the same result.  A token
        after it that was inside would have to begin a secret instead, so what that
        loses counts as a gain too, and so does the third pair of tags that changes."""
        score = self.emit[features].sum(1)
        tags = np.zeros(len(score), np.int8)
        usual = np.delete(self.move.ravel(), 3 * OUTSIDE + INSIDE)
        most = 3 * (usual.max() - usual.min()) + np.append(np.maximum(score[1:, INSIDE] - score[1:, BEGIN], 0), 0)[:len(score)]
        open_ = np.flatnonzero(score[:, OUTSIDE] - score[:, 1:].max(1) <= most)
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            best = score[run[0]] + (self.move[OUTSIDE] if run[0] else [0, 0, -1e4])
            came = []
            for i in run[1:]:
                paths = best[:, None] + self.move
                came.append(paths.argmax(0))
                best = paths.max(0) + score[i]
            if run[-1] < len(score) - 1:
                best = best + self.move[:, OUTSIDE]
            tag = int(best.argmax())
            for i, step in zip(run[::-1], [*came[::-1], None]):
                tags[i] = tag
                tag = int(step[tag]) if step is not None else tag
        return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def value_spans(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves are: of an assignment, its value alone."""
    out = []
    for start, _, end, kind in base_spans(text):
        if kind == "assign":
            m = PATTERNS[kind][0].match(text, start)
            start = m.start(2)
        out.append((start, end))
    return out


def train(docs: DataFrame, most: int = TRAINING_DOCS) -> ConditionalField:
    """Fit the field on at most ``most`` documents, chosen by their ``doc_id`` alone."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"].fillna("")):
                starts, ends, features = tokens.of(text)
                if len(starts) < WINDOW:
                    continue
                tags = tags_of(starts, ends, value_spans(text))
                secret = np.flatnonzero(tags == BEGIN)[:8]
                places = {*np.maximum(secret - WINDOW // 2, 0).tolist(), doc * 7919 % len(starts)}
                for at in sorted(min(p, len(starts) - WINDOW) for p in places):
                    rows.append((doc, at, features[at:at + WINDOW].ravel(), tags[at:at + WINDOW]))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "features", "tags"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        windows, "doc_id long, at long, features array<int>, tags array<byte>").toPandas().sort_values(["doc_id", "at"])
    field = ConditionalField()
    field.fit(np.array([*rows["features"]], np.int64).reshape(len(rows), WINDOW, PER_TOKEN),
              np.array([*rows["tags"]], np.int64).reshape(len(rows), WINDOW))
    return field


def all_spans(text: str, tokens: Tokens, field: ConditionalField) -> list[tuple[int, int, int, str]]:
    """Pattern matches and, where they leave room, the spans that the field adds."""
    base = base_spans(text)
    starts, ends, features = tokens.of(text)
    tags = field.decode(features)
    begins = np.flatnonzero(tags == BEGIN)
    added = []
    for first in begins.tolist():
        last = first
        while last + 1 < len(tags) and tags[last + 1] == INSIDE:
            last += 1
        a, b = int(starts[first]), int(ends[last])
        if not any(s < b and a < e for s, _, e, _ in base):
            added.append((a, len(PATTERNS), b, LEARNED))
    return sorted([*base, *added])


def joined(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def with_secrets(docs: DataFrame, field: ConditionalField) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, exclusive) of every secret in ``text``.

    A null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = Tokens()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, _, b, k in all_spans(t or "", tokens, shared.value)]
                             for t in texts])

    kept = [c for c in docs.columns if c != "secrets"]
    return docs.select(*kept, scan("text").alias("secrets"))


def span_list(spans: str) -> str:
    """SQL for spans written as kind:start:end and joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``, counted by pattern."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_secrets(docs, train(docs)).drop("text")
    count = lambda kind: F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS),
                        F.sha2(F.expr(span_list(f"filter(secrets, s -> s.kind != '{LEARNED}')")), 256).alias("base_sha256"),
                        F.expr(span_list("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; all rows stay."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, secrets: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, secrets):
            at, kept = 0, []
            for s in spans if text else ():
                if s["end"] > at:
                    if s["start"] >= at:
                        kept += [text[at:s["start"]], "[SECRET]"]
                    at = s["end"]
            out.append("".join([*kept, text[at:]]) if kept else text)
        return pd.Series(out, dtype=object)

    found = with_secrets(docs, train(docs))
    return found.withColumn("text", F.when(F.size("secrets") > 0, mask("text", "secrets")).otherwise(F.col("text"))).select(
        docs.columns)
