"""Language identification with a sparse linear model over character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three letters.  A
multinomial logistic regression is trained on them by follow-the-regularised-leader
steps with elastic-net penalties, which leaves most weights at exactly zero.  Its
probabilities are then calibrated with one temperature on rows kept out of training.

The model is fitted on the Spark driver from a bounded sample of labelled rows
(``TRAINING_ROWS``), drawn evenly over the languages; executors turn the sampled
texts into vectors.  Prediction reads whole texts and runs in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.llm.storage import table

TRAINING_ROWS = 3000
"""Labelled documents that the model is fitted on, at most."""
FEATURES = 1 << 14
CALIBRATION_SHARE = 5
"""Every fifth sampled row sets the temperature instead of the weights."""
UNDETERMINED = "und"

ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.01, 4
"""Step size, its damping, the two penalties, and passes over the sample."""


class Grams:
    """Counts hashed letter n-grams; everything but letters is one separator."""

    def __init__(self) -> None:
        letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.kept = np.where(letters, np.arange(0x110000, dtype=np.uint32), np.uint32(32))

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(features, counts) of a text; no features where it has no letter."""
        code = self.kept[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        spaces = code == 32
        code = code[~(spaces & np.roll(spaces, 1))] if len(code) > 1 else code
        if not len(code) or (code == 32).all():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        one = (code + 1) * np.uint32(2654435761)
        two = (one[:-1] ^ one[1:] >> 7) * np.uint32(2246822519)
        three = (two[:-1] ^ one[2:] >> 11) * np.uint32(3266489917)
        counts = sum(np.bincount(x >> 18, minlength=FEATURES) for x in (one, two, three))
        found = np.flatnonzero(counts)
        return found, counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray, features: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[features]
        return values / max(np.sqrt(values @ values), 1e-9)

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(counts, features) @ self.weights[features]

    def predict(self, features: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        p = softmax(self.logits(features, counts) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: pd.DataFrame) -> LanguageModel:
    """Train on rows of (lang, features, counts)."""
    languages = sorted(rows["lang"].unique())
    seen = np.bincount(np.concatenate([*rows["features"], np.zeros(0, np.int64)]).astype(np.int64), minlength=FEATURES)
    model = LanguageModel(languages, np.log((1 + len(rows)) / (1 + seen)) + 1, np.zeros((FEATURES, len(languages))))
    if len(languages) < 2:
        return model
    target = np.searchsorted(languages, rows["lang"])
    data = [(np.asarray(f, np.int64), np.asarray(c, np.int64), t) for f, c, t in zip(rows["features"], rows["counts"], target)]
    calibration, training = data[::CALIBRATION_SHARE], [r for i, r in enumerate(data) if i % CALIBRATION_SHARE]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(training)):
            features, counts, label = training[i]
            x = model.vector(counts, features)
            own_z, own_n = z[features], n[features]
            w = -np.sign(own_z) * np.maximum(np.abs(own_z) - L1, 0) / ((BETA + np.sqrt(own_n)) / ALPHA + L2)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            new_n = own_n + gradient ** 2
            z[features] = own_z + gradient - (np.sqrt(new_n) - np.sqrt(own_n)) / ALPHA * w
            n[features] = new_n
    model.weights = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)
    logits = np.array([model.logits(f, c) for f, c, _ in calibration])
    labels = np.array([t for *_, t in calibration])
    # Smoothed targets keep a separable sample from asking for certainty.
    doubt = 1 / (len(labels) + 2)
    wanted = np.eye(len(languages))[labels] * (1 - doubt) + doubt / len(languages)
    losses = {t: -(wanted * np.log(softmax(logits / t) + 1e-30)).sum() for t in np.geomspace(0.05, 5, 60).tolist()}
    model.temperature = min(losses, key=losses.get)
    return model


def train(docs: DataFrame, most: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on at most ``most`` rows of ``docs`` (doc_id, text, lang).

    Rows without a text, a letter or a lang are not learned from.  The choice
    depends on ``doc_id`` alone, so equal input gives an equal model."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # A row's rank within its language is about hash * n, which evens the languages out.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.col("n")
    chosen = labelled.join(F.broadcast(sizes.orderBy(F.desc("n"), "lang").limit(most)), "lang").orderBy(share, "doc_id").limit(most)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams()
        for batch in batches:
            found = [grams.count(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "features": [f for f, _ in found], "counts": [c for _, c in found]})

    rows = docs.where("lang is not null and text is not null").join(
        F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("doc_id", "text", "lang").mapInPandas(
        vectors, "doc_id long, lang string, features array<int>, counts array<int>").toPandas()
    rows = rows[rows["features"].map(len) > 0].sort_values(["doc_id", "lang"], ignore_index=True)
    return fit(rows)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams = Grams()
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(*grams.count(t or "")) for t in texts],
                               columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("language")).select(*kept, "language.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``; a third of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "text", "held_out"), model).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is null or has no letter.

    Every other text stays, also one of a language labelled ``und`` and where no row has a
    ``lang`` to learn from.  Repeated rows stay or go together, and an empty table stays empty."""
    model = train(docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string")))
    if not model.languages:
        model.languages, model.weights = ["any"], np.zeros((FEATURES, 1))
    row = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return with_language(row, model).where("score > 0").select("doc.*")
