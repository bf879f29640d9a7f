"""Quality rules by document and by host: count rule failures per host, shrink the
rates towards those of all hosts, and judge each document with its host's verdict."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import IS_SPACE, stored, utf8, windows, word_hashes
from eventlens.session import join_path

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8  # words of a repeated run
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(data: np.ndarray) -> tuple[int, ...]:
    """The ``MEASURES`` of a text: words, their characters, symbols, repeated lines, and
    words inside runs of ``WINDOW`` words that the text has twice or more."""
    words = word_hashes(data)
    chars = int(np.count_nonzero(((data & 0xC0) != 0x80) & ~IS_SPACE[data]))
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    repeated = 0
    if len(words) >= WINDOW:
        runs = windows(words, WINDOW)
        order = np.argsort(runs, kind="stable")
        same = runs[order][1:] == runs[order][:-1]
        starts = np.zeros(len(runs), bool)
        starts[order[1:][same]] = starts[order[:-1][same]] = True
        starts = np.flatnonzero(starts)
        change = np.zeros(len(words) + 1, np.int64)
        change[starts] += 1
        change[starts + WINDOW] -= 1
        repeated = int(np.count_nonzero(np.cumsum(change)[:-1]))
    return len(words), chars, int(np.count_nonzero(SYMBOLS[data])), len(lines) - len(set(lines)), repeated


def measures(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """``key``, ``host`` and the measures of every row; a null text has none of anything."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array([measure(x) for x in utf8(batch.column(2))], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns.T)],
                                             names=["key", "host", *MEASURES])

    chosen = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    kinds = [chosen.schema[c].dataType.simpleString() for c in ("key", "host")]
    return chosen.mapInArrow(of, f"key {kinds[0]}, host {kinds[1]}, " + ", ".join(f"{m} long" for m in MEASURES))


def failed_base() -> Column:
    """Too short to judge, or more than 30 % of its words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def failed_style() -> Column:
    """A weaker sign of junk: a symbol for each fourth word or more, over 30 % repeated
    lines against words of prose, or words far shorter or longer than any language's."""
    return ((4 * F.col("n_symbols") >= F.col("n_words")) | (20 * F.col("n_dup_lines") > F.col("n_words"))
            | (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")))


def host_verdicts(judged: DataFrame, most: float = 0.05) -> DataFrame:
    """Failure rate and verdict of each ``host`` in rows with a boolean ``failed``.

    Rates are shrunk with a beta prior fitted to the hosts themselves by moments: a host
    with few documents stays near the common rate, one with many keeps its own.
    ``distrusted`` holds where the shrunk rate exceeds ``most``. Rows without a host count
    as one host, null.
    """
    counts = stored(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")))
    rate = F.col("bad") / F.col("n")
    mean, spread, inverse = counts.agg(
        F.sum("bad") / F.sum("n"), F.sum(F.col("n") * rate * rate) / F.sum("n"), F.count("*") / F.sum("n")).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    # What the hosts' rates vary beyond what chance makes of their sizes.
    chance = mean * (1 - mean)
    between = max(((spread or 0.0) - mean ** 2 - chance * (inverse or 0.0)) / (1 - min(inverse or 0.0, 0.5)), 1e-6 * chance)
    strength = max(chance / between - 1, 1.0)
    shrunk = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return counts.select("host", "n", "bad", shrunk.alias("rate"), (shrunk > most).alias("distrusted"))


def judged(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
           most: float = 0.05) -> DataFrame:
    """``key``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document that fails the base rules goes. One that fails only a style rule goes if
    its host is distrusted, and stays as an exception elsewhere. A document that breaks
    no rule is always kept, whatever its host.
    """
    found = stored(measures(docs, key, host, text).withColumn("base_failed", failed_base())
                   .withColumn("failed", F.col("base_failed") | failed_style()))
    hosts = stored(host_verdicts(found, most).select(F.col("host").alias("its_host"), "distrusted"))
    kept = ~F.col("base_failed") & ~(F.col("failed") & F.col("distrusted"))
    return (found.join(hosts, F.col("host").eqNullSafe(F.col("its_host")), "left")
            .select(F.col("key").alias(key), *MEASURES, "base_failed", kept.alias("kept")))


def kept_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns. Rows with the same
    key, or all those without one, stay together if any of them is kept."""
    kept = judged(docs, key, host, text).where("kept").select(F.col(key).alias("__kept")).distinct()
    return docs.join(kept, F.col(key).eqNullSafe(F.col("__kept")), "left_semi")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document in the whole ``documents`` table."""
    return judged(spark.read.parquet(join_path(root, "documents.parquet")))
