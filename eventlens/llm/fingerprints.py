"""Document fingerprints: bottom-k sketches of word shingles. They merge across
parts of a text or corpus and estimate resemblance, containment and the number of
distinct shingles without the texts."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import distinct, shingles, utf8

SHINGLE = 5  # words
K = 256  # hashes kept
BYTES = 6  # of each hash
_FULL = float(1 << (8 * BYTES))


def sketch(hashes: np.ndarray, k: int = K) -> np.ndarray:
    """The ``k`` smallest distinct hashes, ascending, cut to ``BYTES`` bytes."""
    return distinct(hashes >> np.uint64(64 - 8 * BYTES))[:k]


def encode(hashes: np.ndarray) -> str:
    """A sketch as text; the empty sketch is the empty text."""
    raw = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BYTES:]
    return base64.b64encode(raw.tobytes()).decode()


def decode(text: str | None) -> np.ndarray:
    """The hashes of a sketch written by ``encode``; a null gives none."""
    raw = np.frombuffer(base64.b64decode(text or ""), np.uint8).reshape(-1, BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - BYTES:] = raw
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def merge(sketches: list[np.ndarray], k: int = K) -> np.ndarray:
    """The sketch of the union of what the ``sketches`` were made of."""
    return distinct(np.concatenate(sketches))[:k] if sketches else np.empty(0, np.uint64)


def count(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * _FULL / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity of the shingle sets, exact if both hold fewer
    than ``k`` in all. Two empty sets are alike, an empty and another are not."""
    union = merge([a, b], k)
    if not len(union):
        return 1.0
    every = np.sort(np.concatenate([a, b]))
    both = every[1:][every[1:] == every[:-1]]
    return float(np.searchsorted(both, union[-1], side="right")) / len(union)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` also has."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * count(merge([a, b], k), k)
    return min(1.0, shared / count(a, k))


def fingerprint(text: Column | str, k: int = K) -> Column:
    """The fingerprint of a text column. Nulls, empty texts and texts of white space
    give the empty fingerprint; a text under five words is one shingle."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([encode(sketch(shingles(x, SHINGLE), k)) for x in utf8(texts)], pa.string())

    return F.arrow_udf(of, "string")(text)


def _compared(measure, a: Column | str, b: Column | str, k: int) -> Column:
    def of(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([measure(decode(p), decode(q), k)
                         for p, q in zip(x.to_pylist(), y.to_pylist())], pa.float64())

    return F.arrow_udf(of, "double")(a, b)


def estimated_resemblance(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Resemblance of two fingerprint columns, 0 to 1; a null counts as empty."""
    return _compared(resemblance, a, b, k)


def estimated_containment(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Share of the first fingerprint's shingles found in the second, 0 to 1."""
    return _compared(containment, a, b, k)


def estimated_distinct(a: Column | str, k: int = K) -> Column:
    """Estimated number of distinct shingles behind a fingerprint column."""
    def of(x: pa.Array) -> pa.Array:
        return pa.array([count(decode(p), k) for p in x.to_pylist()], pa.float64())

    return F.arrow_udf(of, "double")(a)


def merged_fingerprints(df: DataFrame, by: str, column: str = "fingerprint", k: int = K) -> DataFrame:
    """One fingerprint per value of ``by`` for all its rows together.

    The lowest hashes are kept before the shuffle already, so a value that has most of
    the rows still sends only ``k`` hashes from each task.
    """
    def hashes(x: pa.Array) -> pa.Array:
        return pa.array([decode(p).astype(np.int64) for p in x.to_pylist()], pa.list_(pa.int64()))

    def text(x: pa.Array) -> pa.Array:
        return pa.array([encode(np.array([h for h in v if h is not None], np.uint64))
                         for v in x.to_pylist()], pa.string())

    lowest = Window.partitionBy(by).orderBy("hash")
    return (df.select(by, F.explode_outer(F.arrow_udf(hashes, "array<bigint>")(column)).alias("hash"))
            .distinct().withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= k + 1)
            .groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
            .select(by, F.arrow_udf(text, "string")(F.slice("hashes", 1, k)).alias(column)))


def compared_texts(pairs: DataFrame, text: str = "text", edited: str = "edited",
                   following: str = "following") -> DataFrame:
    """Fingerprint a text and its edited form, and estimate how alike the text is to
    that form and to the ``following`` text. Replaces the three text columns.

    One step does it all, so that texts go to Python once and only sketches come back.
    """
    texts = (text, edited, following)
    kept = pairs.drop(*texts).schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [[], [], [], []]
            for own in zip(*(utf8(batch.column(c)) for c in texts)):
                a, b, c = (sketch(shingles(x, SHINGLE)) for x in own)
                for column, value in zip(made, (encode(a), encode(b), resemblance(a, b), resemblance(a, c))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept.names), *map(pa.array, made, (pa.string(), pa.string(), pa.float64(), pa.float64()))],
                names=[*kept.names, "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.fields)
    return pairs.select(*kept.names, *texts).mapInArrow(
        compare, f"{schema}, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
