"""How the vocabulary of each source of documents differs from the other sources of its language.

An audit of a corpus before training: sources that stand far apart from all others,
and the terms that mark them, point at templates, spam, machine output or wrong labels.

Counting moves no strings.  Tasks turn every term into a 64-bit digest, and only digests
and counts are shuffled.  Each term is written out once by a task that meets it; the
smallest and the largest string of a digest show whether two terms share it.  Should that
happen, the terms are counted again with the strings of those digests kept apart.  Text
returns at the end, to the few terms that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from notespark.llm.storage import table, written
from notespark.llm.token_ids import slices

# Letters A to Z become small; all bytes that no term holds become spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SLICE_BYTES = 16_000_000
TERMS_KNOWN = 1_000_000
"""A task forgets which terms it has written out beyond this number, and writes them again."""
LEAST_DOCUMENTS = 3
REPORTED_TERMS = 200
UNIT = 1_000_000_000
"""Shares of a term are whole numbers of this part of its group's terms."""
TERM = ["lang", "digest", "clash"]
COUNTED = "lang string, source string, digest long, clash string, n long, n_docs long, term string"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(text of each occurrence, distinct terms, term of each occurrence)."""
    texts = texts.cast(pa.large_binary())
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2].slice(limits[0], limits[-1] - limits[0]).to_pybytes().translate(FOLDED) if limits[-1] > limits[0] else b""
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(limits - limits[0]), pa.py_buffer(data)])
    split = pc.ascii_split_whitespace(folded)
    coded = split.values.dictionary_encode()
    code = coded.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))
    if (blank := pc.index(coded.dictionary, "").as_py()) >= 0:
        row, code = row[code != blank], code[code != blank]
    return row, coded.dictionary, code


def count_terms(docs: DataFrame, clashing: frozenset[int] = frozenset(), digest_bits: int = 64) -> DataFrame:
    """Partial counts of terms by language and source, a row for each term of a slice of texts.

    ``term`` is filled where the task meets a term for the first time.  ``clash`` is the term
    where its digest is in ``clashing``, else empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[str] = set()
        for batch in batches:
            for start, length in slices(batch["text"], SLICE_BYTES):
                some = batch.slice(start, length)
                groups = pa.Table.from_batches([some.select(["lang", "source"])]).group_by(["lang", "source"]).aggregate([])
                place = {g: i for i, g in enumerate(zip(groups["lang"].to_pylist(), groups["source"].to_pylist()))}
                group = np.array([place[g] for g in zip(some["lang"].to_pylist(), some["source"].to_pylist())])
                # With texts in order of groups, one sort brings equal terms of a text and of a group together.
                order = np.argsort(group, kind="stable")
                turn = np.empty(length, np.int64)
                turn[order] = np.arange(length)
                row, terms, code = terms_of(some["text"])
                if not len(row):
                    continue
                pairs = np.sort(code.astype(np.int64) * length + turn[row])
                code, own = pairs // length, group[order][pairs % length]
                first = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (own[1:] != own[:-1])))
                new_text = np.append(True, pairs[1:] != pairs[:-1])
                n, n_docs = np.diff(np.append(first, len(pairs))), np.add.reduceat(new_text.astype(np.int64), first)
                code, own = code[first], own[first]

                texts = terms.to_pylist()
                digests = np.array([xxh64_intdigest(t) >> 64 - digest_bits for t in texts], np.uint64).view(np.int64)
                shown = np.array([t not in known for t in texts])
                shown = shown[code] & np.append(True, code[1:] != code[:-1])
                known.update(texts)
                if len(known) > TERMS_KNOWN:
                    known.clear()
                clash = np.isin(digests, list(clashing))[code] if clashing else np.zeros(len(code), bool)
                strings = lambda mask: terms.take(pa.array(code, mask=~mask)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [groups["lang"].combine_chunks().take(pa.array(own)), groups["source"].combine_chunks().take(pa.array(own)),
                     pa.array(digests[code]), strings(clash).fill_null(""), pa.array(n, pa.int64()), pa.array(n_docs), strings(shown)],
                    [f.split()[0] for f in COUNTED.split(", ")])

    return docs.mapInArrow(count, COUNTED)


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term, at least 1; null where no term is kept."""
    exact = lambda c: c.cast("decimal(19,0)")
    whole = F.call_function("div", exact(n + 1) * F.lit(UNIT).cast("decimal(10,0)"), F.nullif(exact(total + n_terms), F.lit(0)))
    return whole + 1


def difference(p: str, q: str) -> Column:
    """Squared difference of two shares relative to the second, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_divergence(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from others, and by which terms.

    ``docs`` has lang, source and text; null counts as empty, and other columns are not
    read.  A term is a run of letters and non-ASCII characters, and a language keeps those
    that at least three of its documents hold.  For the part ``pair``, ``item`` is another
    source of the language and ``value`` the sum of the differences over all kept terms.  For
    the part ``term``, ``item`` is a term more common in the source than in its
    language, and ``value`` its difference; only the first 200 are listed.  Ranks go by falling
    value, then by item.  Repeated rows count as documents of their own, sources without terms
    have pairs too, and an empty table gives no rows."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = written(count_terms(docs, digest_bits=digest_bits))
    names = written(partial.where("term is not null").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    # Among a billion terms a shared 64-bit digest is unlikely, so this list is short.
    clashing = frozenset(r.digest for r in names.where("term != last").select("digest").collect())
    if clashing:
        partial = written(count_terms(docs, clashing, digest_bits))
    counts = written(partial.groupBy("lang", "source", "digest", "clash").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))

    one = W.partitionBy(*TERM)
    kept = written(counts.select(
        *TERM, "source", "n", F.sum("n").over(one).alias("lang_n"), F.sum("n_docs").over(one).alias("in_docs"),
        (F.row_number().over(one.orderBy("source")) == 1).alias("first")).where(F.col("in_docs") >= LEAST_DOCUMENTS).drop("in_docs"))
    n_terms = kept.groupBy("lang").agg(F.count_if("first").alias("n_terms"), F.sum("n").alias("lang_total"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    sources = docs.select("lang", "source").distinct().join(n_terms, "lang", "left").join(own, ["lang", "source"], "left").na.fill(0)
    sources = written(sources.withColumn("none", share(F.lit(0), F.col("total"), F.col("n_terms"))))
    shares = written(kept.join(sources, ["lang", "source"]).select(
        *TERM, "source", "none", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q")))
    return source_pairs(sources, shares).unionByName(marking_terms(shares, names))


def source_pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Every two sources of a language, with the sum of their differences over all its terms.

    A term that a source lacks has the same share there as any other such term.  The sum
    therefore starts from two sources without terms, adds each one's own terms by their shares,
    and corrects the terms that both have, which alone need a join by term."""
    a, b = sources.alias("a"), sources.alias("b")
    pair = [F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item")]
    two = F.expr("a.lang = b.lang and a.source != b.source")
    base = a.join(b, two).select(*pair, F.coalesce(
        F.expr("a.n_terms - a.own_terms - b.own_terms") * difference("a.none", "b.none"), F.lit(0)).alias("value"))
    steps = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    left = steps.alias("a").join(b, two).select(*pair, (F.col("n") * difference("a.p", "b.none")).alias("value"))
    right = a.join(steps.alias("b"), two).select(*pair, (F.col("n") * difference("a.none", "b.p")).alias("value"))
    a, b = shares.alias("a"), shares.alias("b")
    both = a.join(b, F.expr("a.lang = b.lang and a.digest = b.digest and a.clash = b.clash and a.source != b.source")).select(
        *pair, (difference("a.p", "b.p") - difference("a.p", "b.none") - difference("a.none", "b.p")
                + difference("a.none", "b.none")).alias("value"))
    summed = base.union(left).union(right).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(summed, "pair")


def marking_terms(shares: DataFrame, names: DataFrame) -> DataFrame:
    """The terms that are more common in a source than in its language, by their difference."""
    more = shares.where("p > q").select(*TERM, "source", difference("p", "q").alias("value"))
    by_value = W.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Terms that tie at the limit need their texts to be told apart.
    first = more.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= REPORTED_TERMS)
    named = first.join(names, "digest").select("lang", "source", F.coalesce(F.nullif("clash", F.lit("")), "term").alias("item"), "value")
    return ranked(named, "term").where(F.col("rank") <= REPORTED_TERMS)


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all ``documents``."""
    return source_divergence(table(spark, folder, "documents"))
