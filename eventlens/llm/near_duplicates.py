"""Near duplicates: an exact Jaccard join of word-shingle sets and the components of
its links.

Sets are joined size-aware. Two sets that are alike enough share most of their shingles,
so they must meet among each one's few rarest. A small set lists every pair of its rarest
shingles, which hardly any other set has by chance. For a large set there would be too many
pairs; it enters the inverted list of each single rare shingle, and the lists that two sets
share are counted. The boundary is where both cost the same. Sets that meet often enough are
then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import LOWER, mix, shingles, stored, utf8
from eventlens.llm.graphs import components
from eventlens.session import join_path

SLOTS = 1 << 20  # counters that tell common from rare shingles; their memory is fixed
SEGMENTS = 64  # parts in which the counters are added up
BLOCK = 256  # sets compared with each other in one task
SURE = 8  # shingles that sets must share among their rarest before texts are compared
FEW = 8  # members of an inverted list that are paired as rows; longer lists go in blocks
COLUMNS = 1 << 14  # shared shingles compared at once


def spare(sizes, percent: int):
    """How many of its shingles a set may lack in a partner of at least that likeness."""
    return sizes - -(-percent * sizes // 100)


def levels(docs: DataFrame, size: int, lower: bool) -> np.ndarray:
    """How common the shingles of each hash slot are in the whole corpus, as small numbers.

    Every text is counted into ``SLOTS`` counters. Tasks deal theirs out in ``SEGMENTS``, each
    of which is added up in one task, so the driver gets one finished table of fixed size. It
    only orders shingles: a slot that looks more common than it is costs time, never a link.
    """
    width = SLOTS // SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            found = [shingles(LOWER[x] if lower else x, size) >> np.uint64(44) for x in utf8(batch.column(0))]
            for at in range(0, len(found), 1000):
                total += np.bincount(np.concatenate(found[at:at + 1000]).astype(np.int64), minlength=SLOTS).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SEGMENTS, dtype=np.int32)),
                                              pa.array([x.tobytes() for x in total.reshape(-1, width)], pa.binary())],
                                             names=["segment", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, segment = np.zeros(width, np.float32), None
        for batch in batches:
            segment = batch.column(0)[:1]
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        if segment:
            yield pa.RecordBatch.from_arrays([segment, pa.array([total.tobytes()], pa.binary())], names=["segment", "counts"])

    total = np.zeros((SEGMENTS, width), np.float32)
    for segment, counts in (docs.select("text").mapInArrow(count, "segment int, counts binary")
                            .repartitionById(SEGMENTS, "segment").mapInArrow(add, "segment int, counts binary").collect()):
        total[segment] = np.frombuffer(counts, np.float32)
    return np.rint(4 * np.log2(1 + total.ravel() / max(total.mean(dtype=float), 1.0))).astype(np.uint8)


def shingle_sets(docs: DataFrame, size: int, percent: int, lower: bool) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, two hashes of the whole set, and the ``rare``
    shingles, rarest first, ``SURE`` more than it can lack in a partner."""
    order = docs.sparkSession.sparkContext.broadcast(levels(docs, size, lower))
    other = np.uint64(0x5851F42D4C957F2D)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, rare = [], []
            for data in utf8(batch.column(1)):
                found = shingles(LOWER[data] if lower else data, size)
                level = order.value[(found >> np.uint64(44)).astype(np.int64)]
                take = min(len(found), spare(len(found), percent) + SURE)
                rare.append(found[np.argsort(level, kind="stable")[:take]].view(np.int64))
                sums.append((len(found), *(int(x.sum(dtype=np.uint64).view(np.int64)) for x in (mix(found), mix(found ^ other)))))
            columns = list(zip(*sums)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(rare, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "h1", "h2", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, h1 long, h2 long, rare array<long>"))
    order.destroy()
    return sets


def boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which listing pairs costs less than scanning inverted lists.

    A set that can lack d shingles lists (d + 2)(d + 1) / 2 pairs, or scans d + 1 lists,
    whose mean length is measured on all sets.
    """
    rows, kinds = sets.select(F.explode("rare").alias("x")).agg(F.count("x"), F.approx_count_distinct("x")).first()
    most = int(2 * rows / max(kinds, 1))
    return -(-100 * (most + 1) // (100 - percent))


def meeting_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``doc_id`` such that any two sets that are alike enough share a key, or as
    many as the smaller ``need`` of the two."""
    limit = boundary(sets, percent)
    lacks = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    few = F.slice("rare", 1, lacks + 2)
    pairs = F.flatten(F.transform(few, lambda x, i: F.transform(
        F.filter(few, lambda y, j: j > i), lambda y: F.xxhash64(F.least(x, y), F.greatest(x, y)))))
    # Partners on both sides of the boundary meet in the inverted lists, so sets just
    # above it list pairs too, for their partners just above.
    small = F.when(F.col("n_shingles") * percent < 100 * limit, pairs)
    large = F.when(F.col("n_shingles") >= limit, F.col("rare"))
    need = F.when(small.isNull(), F.size("rare") - lacks).otherwise(1)
    keys = F.concat(*(F.coalesce(x, F.array().cast("array<long>")) for x in (small, large)))
    if percent <= 50:
        # Sets so small that one shared shingle can be enough have no pair in common.
        keys = F.array_distinct(F.when(F.col("n_shingles") * percent <= 100, F.concat(keys, "rare")).otherwise(keys))
    return sets.select("doc_id", need.alias("need"), F.explode(keys).alias("key"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.concatenate(([True], every[1:] != every[:-1], [True]))
    shared = ~(new[1:] & new[:-1])
    owner, which = owner[shared], np.cumsum(new[:-1][shared]) - 1
    common = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(which[-1]) + 1 if len(which) else 0, COLUMNS):
        a, b = np.searchsorted(which, (first, first + COLUMNS))
        has = np.zeros((len(sets), int(which[b - 1]) - first + 1), np.float32)
        has[owner[a:b], which[a:b] - first] = 1
        common += has @ has.T
    return common


def spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what the square matrix ``near`` joins, one for each member of a group
    but its first: a large group is never listed pair by pair."""
    found, free = [], np.ones(len(near), bool)
    for start in np.flatnonzero(near.sum(axis=0) > 1):
        if free[start]:
            free[start], reached = False, [start]
            while reached:
                more = np.flatnonzero(near[reached.pop()] & free)
                free[more] = False
                reached += more.tolist()
                found += [(start, x) for x in more]
    return found


def possible(rare: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be alike enough, going by their rarest shingles alone.

    All lists follow one order. Of two partners' lists, all that the one which ends earlier in
    that order shares with the other set is also in the other's list, and it lacks little.
    """
    least = np.array([len(r) for r in rare]) - spare(sizes, percent)
    return overlaps(rare) >= np.minimum(least[:, None], least)


def alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``percent`` / 100."""
    sizes, common = np.array([len(s) for s in sets], float), overlaps(sets)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal the ``n`` members of each group to pairs of blocks ``x``, ``y`` of about ``BLOCK``
    each, such that any two members meet and no task holds more than two blocks."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id", group), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (members.select("doc_id", group, own.alias("own"), other.alias("other"))
            .select("doc_id", group, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))


def similarity_links(docs: DataFrame, sets: DataFrame, size: int, percent: int, lower: bool) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``sets`` that join all sets joined by likeness.

    Sets that meet at a key are first compared by their rarest shingles. That leaves groups of
    possible partners, whose texts are then read once and compared in full.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def links(table: pa.Table, near: np.ndarray) -> pa.Table:
        found = np.array(spanning(near), np.int64).reshape(-1, 2)
        ids = table["doc_id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(found[:, 0])), "b": ids.take(pa.array(found[:, 1]))})

    def compare_rare(table: pa.Table) -> pa.Table:
        rare = [x.values.to_numpy() for x in table["rare"]]
        return links(table, possible(rare, table["n_shingles"].to_numpy(), percent))

    def compare_texts(table: pa.Table) -> pa.Table:
        found = [shingles(LOWER[x] if lower else x, size) for c in table["text"].chunks for x in utf8(c)]
        return links(table, alike(found, percent))

    keys = meeting_keys(sets, percent)
    # Near copies meet at many keys; keys with the same members are taken together.
    groups = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("n > 1")
              .groupBy("n", "who").agg(F.min("key").alias("key"), F.count("*").alias("times")))
    met = stored(keys.join(stored(groups.drop("who")), "key"))
    short = met.where(F.col("n") <= FEW)
    one, two = (short.select("key", "times", F.col("doc_id").alias(x), F.col("need").alias(f"need_{x}")) for x in "ab")
    counted = (one.join(two.drop("times"), "key").where("a < b").groupBy("a", "b")
               .agg(F.sum("times").alias("shared"), F.min(F.least("need_a", "need_b")).alias("need"))
               .where("shared >= need").select("a", "b"))
    long = stored(in_blocks(met.where(F.col("n") > FEW), "key"))
    maybe = (sets.select("doc_id", "n_shingles", "rare").join(long, "doc_id")
             .groupBy("key", "x", "y").applyInArrow(compare_rare, f"a {kind}, b {kind}")).unionByName(counted)
    partners = components(maybe).select(F.col("node").alias("doc_id"), "component")
    counts = partners.groupBy("component").agg(F.count("*").alias("n"))
    dealt = stored(in_blocks(partners.join(counts, "component"), "component"))
    # The list of partners grows with the documents, so it is never broadcast.
    return (docs.select("doc_id", "text").join(dealt.hint("merge"), "doc_id")
            .groupBy("component", "x", "y").applyInArrow(compare_texts, f"a {kind}, b {kind}"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, lower: bool = True,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, directly or over others.

    Returns for each row of ``docs`` its key, ``n_shingles`` and ``component_id``, the smallest
    key in its group. A text shorter than a shingle counts as one shingle; a text without
    words has none and joins nothing. The join is exact. Texts with equal sets are compared
    once. Keys should be unique; rows with the same key count as linked. Rows without a key
    join nothing and have no ``component_id``.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sets = shingle_sets(docs, size, percent, lower)
    classes = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy("h1", "h2", "n_shingles")
                     .agg(F.min(F.struct("doc_id", "rare")).alias("first"))
                     .select("h1", "h2", "n_shingles", "first.*"))
    joined = components(similarity_links(docs, classes, size, percent, lower))
    group = (classes.select("h1", "h2", "n_shingles", F.col("doc_id").alias("node"))
             .join(joined, "node", "left")
             .select("h1", "h2", "n_shingles", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sets.select("doc_id", "n_shingles", "h1", "h2").join(group, ["h1", "h2", "n_shingles"], "left")
            .select(F.col("doc_id").alias(key), "n_shingles", component.alias("component_id")))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """The rows of ``docs`` that come first in their group, with their own columns. Rows
    without a key stay."""
    groups = near_duplicate_groups(docs, size, percent, True, key, text)
    first = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("__first")).distinct()
    return docs.join(first, F.col(key).eqNullSafe(F.col("__first")), "left_semi")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the whole ``documents`` table at three-word shingles and 90 % likeness."""
    return near_duplicate_groups(spark.read.parquet(join_path(root, "documents.parquet")), 3, 90)
