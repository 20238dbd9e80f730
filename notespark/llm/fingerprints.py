"""Quartile bucket digests: short fingerprints whose difference tells how alike two texts are.

Every triplet of bytes at fixed distances is hashed into one of 256 buckets and
counted.  A bucket is then written as the quartile of all buckets that its count
falls in (two bits), after a byte for the text's length on a logarithmic scale.
The distances between the bytes of a triplet reach across syllables, so the
buckets show the wording of a text more than its language.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
SECOND, THIRD = 4, 9
"""Distances of a triplet's second and third byte from its first."""


def digest(text: bytes) -> str:
    """130 hex digits: the length code and the quartile of each bucket.

    A text too short for one triplet has the digest of its length alone."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    length = round(8 * math.log2(len(text) + 1))
    if len(data) <= THIRD:
        return f"{length:02x}" + "0" * (BUCKETS // 2)
    mixed = (data[:-THIRD] << 16 | data[SECOND:SECOND - THIRD] << 8 | data[THIRD:]) * np.uint32(2654435761)
    counts = np.bincount(mixed >> 24, minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    level = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = level[:, 0] << 6 | level[:, 1] << 4 | level[:, 2] << 2 | level[:, 3]
    return f"{min(length, 255):02x}" + packed.tobytes().hex()


def levels(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(fingerprint[2:]), np.uint8)
    return (packed[:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int16)


def difference(one: str, other: str) -> int:
    """Difference score of two digests, from 0 to ``MOST_DIFFERENT``.

    A bucket adds the distance of its quartiles, and twice that from one end to
    the other; lengths add their distance beyond a factor of about 1.1."""
    apart = np.abs(levels(one) - levels(other))
    lengths = abs(int(one[:2], 16) - int(other[:2], 16))
    return min(MOST_DIFFERENT, int(apart.sum() + 3 * (apart == 3).sum()) + max(0, lengths - 1))


MOST_DIFFERENT = 2 * BUCKETS
"""Unrelated texts score about 1.6 a bucket, so the bound keeps all that tells texts apart."""


def likeness(one: str, other: str) -> float:
    """1 for equal digests, 0 at the largest difference score."""
    return 1 - difference(one, other) / MOST_DIFFERENT


def compare_texts(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of ``text``, and how near it is to that of other columns.

    ``others`` maps a text column to a name: the column ``<name>_fingerprint`` gets
    its digest and ``near_<name>`` its likeness to ``text``, from 0 to 1.  The texts
    themselves are dropped, all other columns stay.  A null text counts as empty."""
    names = list(others.values())
    fields = ["fingerprint: string", *(f"{n}_fingerprint: string, near_{n}: double" for n in names)]

    @F.pandas_udf(f"struct<{', '.join(fields)}>")
    def compare(own: pd.Series, *rest: pd.Series) -> pd.DataFrame:
        digests = [[digest((t or "").encode()) for t in column] for column in (own, *rest)]
        out = {"fingerprint": digests[0]}
        for name, column in zip(names, digests[1:]):
            out[f"{name}_fingerprint"] = column
            out[f"near_{name}"] = [likeness(a, b) for a, b in zip(digests[0], column)]
        return pd.DataFrame(out)

    kept = [c for c in docs.columns if c not in (text, *others)]
    return docs.select(*kept, compare(text, *others).alias("compared")).select(*kept, "compared.*")
