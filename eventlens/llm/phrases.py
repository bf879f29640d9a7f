"""Collocations: phrases whose words occur together far more often than by chance.

The first pass over the texts finds which word sequences can be frequent at all. Their counts
are dealt out by hash; each part is added up in a Misra-Gries summary, which takes the same
amount off all counters when it is full. What it takes off stays below the threshold, so every
frequent sequence survives, in memory that does not follow the number of different sequences.
The survivors are marked in a bitmap of fixed size. The second pass counts, by their own text,
the sequences whose mark is set; sequences that share a mark by chance drop out there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import LOWER, mix, range_hashes, stored, utf8
from eventlens.session import join_path

CHUNK = 1 << 20  # bytes of text taken at once; a longer text is taken whole
SLICE = 1 << 18  # bytes hashed at once
HELD = 1 << 21  # counts of different sequences that a task holds before it passes them on
CAPACITY = 1 << 20  # counters of a summary
MARKS = 27  # the bitmap has 2 ** 27 bits: 16 MB
_BASE = np.uint64(0xD1342543DE82EF95)

#: What each byte is: part of a word (0), a blank between words (1) or an end of a piece (2).
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The lower-case texts of each language of ``lang, text`` rows, one after the other."""
    langs = pc.fill_null(batch.column(0).cast(pa.string()), "und").dictionary_encode()
    texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        own = texts.filter(pc.equal(langs.indices, code))
        part = np.cumsum(pc.binary_length(own).to_numpy() + 1) // CHUNK
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(own)]
        for a, b in zip(cuts, cuts[1:]):
            data = LOWER[np.frombuffer(b"\n".join(utf8(own.slice(a, b - a))), np.uint8)]
            blank = KIND[data] == 1
            data[blank] = 0x20
            yield lang, data[~(blank & np.concatenate(([False], blank[:-1])))] if len(data) else data


def words(data: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start, end and piece of each word; the hash depends on the language."""
    found, at = [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data) and not KIND[data[end]]:
            end += 1
        part = data[at:end]
        apart = np.concatenate(([True], KIND[part] > 0, [True]))
        edges = np.flatnonzero(apart[1:] != apart[:-1])
        starts, ends = edges[::2], edges[1::2]
        found.append((range_hashes(part, starts, ends), starts + at, ends + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)
    seed = np.frombuffer(hashlib.sha256(lang.encode()).digest()[:8], np.uint64)
    return mix(hashes ^ seed), starts, ends, np.searchsorted(np.flatnonzero(KIND[data] == 2), starts)


def sequences(hashes: np.ndarray, pieces: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the first words of the sequences inside one piece and
    the hashes of these sequences."""
    total = hashes
    for size in range(1, min(longest, len(hashes)) + 1):
        if size > 1:
            total = total[:-1] * _BASE + hashes[size - 1:]
        first = np.flatnonzero(pieces[:len(total)] == pieces[size - 1:])
        yield size, first, mix(total[first] + np.uint64(size))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first, dtype=counts.dtype)


class Summary:
    """A Misra-Gries summary of counts; summaries merge by adding one's counters to another.

    A counter falls short of the true count by at most ``lost``, which stays below
    ``threshold``: every key that occurs that often is among ``frequent()``. That takes no more
    than ``capacity`` counters if this exceeds the sum of all counts divided by ``threshold``;
    with a larger sum the summary grows rather than lose a key.
    """

    def __init__(self, threshold: int, capacity: int = CAPACITY):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.keys, self.counts = summed(np.concatenate(keys), np.concatenate(counts))
        self.waiting = []
        over = len(self.keys) - self.capacity
        if over > 0:  # the smallest counters go, and all others fall by as much
            off = min(int(np.partition(self.counts, over - 1)[over - 1]), self.threshold - 1 - self.lost)
            left = self.counts > off
            self.keys, self.counts, self.lost = self.keys[left], self.counts[left] - off, self.lost + off

    def frequent(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def part_bits(spark: SparkSession) -> int:
    """Hashes are dealt to 2 to this power parts, each added up in one task."""
    return min(max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1), 16)


def marked_sequences(texts: DataFrame, longest: int, threshold: int, capacity: int = CAPACITY) -> np.ndarray:
    """A bitmap that has the mark of every word sequence with ``threshold`` occurrences in its
    language. Nothing else reaches the driver."""
    bits = part_bits(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> pa.RecordBatch:
            keys, counts = summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
            part = (keys >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange((1 << bits) + 1)).tolist()
            low = (keys >> np.uint64(32 - bits)).astype(np.uint32)
            rows = [(p, low[a:b].tobytes(), counts[a:b].tobytes())
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_pylist([dict(zip(("part", "keys", "counts"), r)) for r in rows], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for lang, data in texts_by_language(batch):
                hashes, _, _, pieces = words(data, lang)
                for _, _, found in sequences(hashes, pieces, longest):
                    keys, counts = np.unique(found, return_counts=True)
                    held.append((keys, counts.astype(np.uint32)))
                if sum(len(k) for k, _ in held) > HELD:
                    yield parts()
                    held = []
        if held:
            yield parts()

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part = Summary(threshold, capacity), None
        for batch in batches:
            part = batch.column(0)[:1]
            for keys, counts in zip(batch.column(1), batch.column(2)):
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32))
        if part:
            found = np.zeros(1 << (MARKS - bits), np.uint8)
            found[summary.frequent() >> np.uint32(32 - MARKS + bits)] = 1
            yield pa.RecordBatch.from_arrays([part, pa.array([np.packbits(found).tobytes()])], names=["part", "marks"])

    found = np.zeros((1 << bits, 1 << (MARKS - bits - 3)), np.uint8)
    rows = (texts.mapInArrow(count, "part int, keys binary, counts binary")
            .repartitionById(1 << bits, "part").mapInArrow(survivors, "part int, marks binary"))
    for part, marks in rows.collect():
        found[part] = np.frombuffer(marks, np.uint8)
    return found.ravel()


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts at these places of ``data``."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


COUNTED = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("f", pa.int64())])


class Counts:
    """Exact counts of phrases; equal ones are added up whenever many have come together."""

    def __init__(self):
        self.tables, self.rows = [COUNTED.empty_table()], 0

    def add(self, table: pa.Table) -> None:
        self.tables.append(table)
        self.rows += len(table)
        if self.rows > HELD:
            self.tables = [self.total()]
            self.rows = len(self.tables[0])

    def total(self) -> pa.Table:
        added = pa.concat_tables(self.tables).group_by(COUNTED.names[:4], use_threads=False).aggregate([("f", "sum")])
        return added.rename_columns([*COUNTED.names[:4], "f"])


def frequent_sequences(docs: DataFrame, longest: int = 5, threshold: int = 100, capacity: int = CAPACITY) -> DataFrame:
    """Exact counts of all word sequences of up to ``longest`` words that occur ``threshold``
    times in their language: ``lang, size, phrase, f``. The row with size 0 counts all words.

    Each task sends what it has counted as one packed table to each part of the hashes.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    marks = docs.sparkSession.sparkContext.broadcast(marked_sequences(texts, longest, threshold, capacity))
    bits = part_bits(docs.sparkSession)

    def packed(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("part")
        cuts = np.searchsorted(table["part"].to_numpy(), np.arange((1 << bits) + 1)).tolist()
        rows = []
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, COUNTED) as writer:
                    writer.write_table(table.slice(a, b - a).combine_chunks())
                rows.append((part, out.getvalue().to_pybytes()))
        return pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int32()), pa.array([t for _, t in rows], pa.binary())],
                                          names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counts()
        for batch in batches:
            for lang, data in texts_by_language(batch):
                hashes, starts, ends, pieces = words(data, lang)
                held.add(pa.table([[0], [lang], [0], [""], [len(hashes)]], schema=COUNTED))
                for size, first, found in sequences(hashes, pieces, longest):
                    at = (found >> np.uint64(64 - MARKS)).astype(np.int64)
                    kept = np.flatnonzero(marks.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1)
                    keys, which, counts = np.unique(found[kept], return_index=True, return_counts=True)
                    begin = first[kept[which]]
                    held.add(pa.table([
                        pa.array((keys >> np.uint64(64 - bits)).astype(np.int32)), pa.repeat(lang, len(keys)),
                        pa.repeat(pa.scalar(size, pa.int32()), len(keys)),
                        gathered(data, starts[begin], ends[begin + size - 1]), pa.array(counts)], schema=COUNTED))
            if held.rows > HELD // 2:
                yield packed(held.total())
                held = Counts()
        yield packed(held.total())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counts()
        for batch in batches:
            for counts in batch.column(1):
                held.add(pa.ipc.open_stream(counts.as_buffer()).read_all())
        total = held.total()
        often = pc.or_(pc.greater_equal(total["f"], threshold), pc.equal(total["size"], 0))
        yield from total.filter(often).drop_columns("part").to_batches()

    return (texts.mapInArrow(count, "part int, counts binary").repartitionById(1 << bits, "part")
            .mapInArrow(add, "lang string, size int, phrase string, f long"))


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, longest: int = 5, threshold: int = 100, contained: int = 100, top: int = 2000,
                 capacity: int = CAPACITY) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language by how much more often
    they occur than their parts would together by chance.

    Texts are lower-cased (A to Z) and split at punctuation and line ends into pieces, these at
    blanks into words. With ``a`` the phrase's count, ``l`` and ``r`` those of its two parts
    and ``n`` the number of words, the score is ``1000 * a * n / (l * r)``, rounded down, for
    the cut with the lowest score. Phrases that occur in a longer one ``contained`` percent of
    the time are left out. A missing language counts as ``und``, a missing text as empty.
    """
    counted = stored(frequent_sequences(docs, longest, threshold, capacity))
    phrases = counted.where("size > 1")
    longer = phrases.where("size > 2").select("lang", F.explode(F.array(
        _part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"), "f")
    inside = longer.groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    kept = (phrases.join(inside, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < contained * F.col("f"))))
    cuts = (kept.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("first", _part(1, F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("size") - F.col("k"))))
    first, rest = (counted.select("lang", F.col("phrase").alias(x), F.col("f").alias(y)) for x, y in (("first", "l"), ("rest", "r")))
    total = counted.where("size = 0").select("lang", F.col("f").alias("n"))
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("(1000BD * cast(a as decimal(15, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(total, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of the whole ``documents`` table, by language."""
    return collocations(spark.read.parquet(join_path(root, "documents.parquet")))
