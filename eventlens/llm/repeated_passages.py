"""Remove passages that documents share: hash every run of consecutive sentences, join
the runs of the whole corpus, and keep each repeated run only where it occurs first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import distinct, range_hashes, stored, utf8, word_bounds, word_hashes
from eventlens.session import join_path

STOPS = np.isin(np.arange(256), list(b".!?"))


def runs(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte, end byte and ``again`` flag of each run of sentences in a text.

    A sentence ends after ``.``, ``!`` or ``?`` and at a line feed. From each sentence on,
    and back from each, the shortest run with at least ``least`` words counts; together
    these cover any longer repeated run whole. ``again``: the text has the run earlier.
    """
    starts, ends = word_bounds(data)
    n = len(starts)
    if n < least:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, bool))
    feeds = np.concatenate(([0], np.cumsum(data == 10)))
    close = STOPS[data[ends - 1]]
    close[:-1] |= feeds[starts[1:]] > feeds[ends[:-1]]
    close[-1] = True
    cuts = np.concatenate(([0], np.flatnonzero(close) + 1))  # sentence edges, counted in words
    after = np.searchsorted(cuts, cuts + least)
    before = np.searchsorted(cuts, cuts - least, side="right") - 1
    last = len(cuts) - 1
    order = np.arange(len(cuts))
    ahead, behind = after <= last, before >= 0
    pairs = distinct(np.concatenate((order[ahead] * len(cuts) + after[ahead], before[behind] * len(cuts) + order[behind])))
    a, b = cuts[pairs // len(cuts)], cuts[pairs % len(cuts)]
    hashes = range_hashes(word_hashes(data), a, b)
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    return hashes, starts[a], np.append(starts, len(data))[b], again


def repeated_runs(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of each run that is not the first of its kind."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(x, least) for x in utf8(batch.column(1))]
            if found:
                hashes, start, end, again = map(np.concatenate, zip(*found))
                owner = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(hashes.view(np.int64)), pa.array(start.astype(np.int32)),
                     pa.array(end.astype(np.int32)), pa.array(again)], names=["doc_id", "run", "start", "end", "again"])

    every = stored(docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, run long, start int, end int, again boolean"))
    shared = (every.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first != last").select("run", "first"))
    later = every.join(shared, "run").where((F.col("doc_id") != F.col("first")) | F.col("again"))
    # Runs that only one document repeats are in no row of shared.
    own = every.where("again")
    return later.select("doc_id", "start", "end").unionByName(own.select("doc_id", "start", "end"))


def without(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """A text without the given byte spans, which may overlap, and how many parts went."""
    kept, at, parts = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not parts:
            kept.append(data[at:start])
            parts += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), parts


def without_repeated_passages(docs: DataFrame, least: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` (``key`` and ``text``) without the sentences that repeat.

    Sentences go where a run of them with at least ``least`` words also occurs in a document
    with a smaller key, or earlier in the same one. ``least`` is far below the length of a
    passage, as edits may cut its first and last sentence. ``removed_parts`` and ``removed_chars``
    tell what went. A null text stays null. Rows with the same key count as one document.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_runs(docs, least).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                left, parts = (text, 0) if not spans else without(text.encode(), spans)
                left = left.decode() if parts else left
                rows.append((left, parts, len(text or "") - len(left or "")))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64())))],
                names=["doc_id", "text", "removed_parts", "removed_chars"])

    return (docs.join(stored(spans), "doc_id", "left")
            .mapInArrow(cut, f"doc_id {kind}, text string, removed_parts int, removed_chars long")
            .withColumnsRenamed({"doc_id": key, "text": text}))


def distinct_passages(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return without_repeated_passages(spark.read.parquet(join_path(root, "documents.parquet")))
