"""Toxicity of texts by their nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over the character sequences that go with a
label. The examples lie in an inverted index whose lists are cut into blocks. The greatest
weight of each block bounds what any example in it can reach, so only blocks that can hold a
nearer example are read, and the nearest ones are exact. Their votes, weighted by nearness,
become a probability by what the same votes meant among the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import IS_SPACE, LOWER, mix, stored, utf8
from eventlens.session import join_path

EXAMPLES = 8192  # labelled texts in the index, at most
TERMS = 4096  # character sequences compared, at most
SIZE = 5  # bytes of a sequence
SURE = 33.0  # chi-square from which a sequence goes with a label: chance in 1 of 10 ** 8
NEIGHBOURS = 7
BLOCK = 32  # examples of a block
FIRST = 8  # blocks read before the bound is used
SHOWN = 3  # examples given as evidence
LEVELS = 100  # steps of the votes in the calibration
SLOTS = 20  # sequences are told apart by so many bits of their hash
SLICE = 1 << 20  # bytes hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)


def sequence_slots(data: np.ndarray) -> Iterator[np.ndarray]:
    """The slot of each sequence of ``SIZE`` bytes in a text, in slices. Letters A to Z are
    lower-cased, white space counts as one blank, and the text stands between blanks."""
    space = IS_SPACE[data]
    text = LOWER[data[~(space & np.concatenate((space[1:], [True])))]]
    text = text[1:] if space[:1].any() and len(text) else text
    text = np.concatenate(([0x20], np.where(IS_SPACE[text], 0x20, text), [0x20])).astype(np.uint8)
    for at in range(0, len(text) - SIZE + 1, SLICE):
        part = text[at:at + SLICE + SIZE - 1]
        count = len(part) - SIZE + 1
        total = np.zeros(count, np.uint64)
        for k in range(SIZE):
            total = total * _BASE + part[k:k + count] + np.uint64(1)
        yield (mix(total) >> np.uint64(64 - SLOTS)).astype(np.int64)


@dataclass
class Terms:
    """The slots that are compared: ``number`` of each slot or -1, and the terms' weights."""

    number: np.ndarray
    idf: np.ndarray

    def vector(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights, of length one; none for a text without terms."""
        counts = np.zeros(len(self.idf), np.int64)
        for slots in sequence_slots(data):
            found = self.number[slots]
            counts += np.bincount(found[found >= 0], minlength=len(counts))
        terms = np.flatnonzero(counts)
        weights = (1 + np.log(counts[terms])) * self.idf[terms]
        return terms.astype(np.int16), (weights / max(np.sqrt((weights ** 2).sum()), 1e-9)).astype(np.float32)


def telling_terms(examples: DataFrame) -> Terms:
    """The character sequences that occur with one label more often than by chance, the surest
    ones first, in a sample of ``text, toxic`` rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << SLOTS), np.int32)
        for batch in batches:
            for data, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                own = np.zeros(1 << SLOTS, bool)
                for slots in sequence_slots(data):
                    own[slots] = True
                found[toxic] += own
        used = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(found[k][used]) for k in (0, 1))],
                                         names=["slot", "clean", "toxic"])

    clean, toxic = examples.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    c, t = F.col("clean").cast("double"), F.col("toxic").cast("double")
    apart = (clean + toxic) * (t * (clean - c) - c * (toxic - t)) ** 2
    by_chance = (c + t) * (clean + toxic - c - t) * clean * toxic
    rows = (examples.select("text", "toxic").mapInArrow(count, "slot int, clean int, toxic int")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .select("slot", (c + t).alias("n"), F.try_divide(apart, by_chance).alias("sure")).where(F.col("sure") >= SURE)
            .orderBy(F.desc("sure"), "slot").limit(TERMS).collect())
    number = np.full(1 << SLOTS, -1, np.int16)
    number[np.array([r.slot for r in rows], int)] = np.arange(len(rows))
    return Terms(number, np.log((1 + clean + toxic) / (1 + np.array([r.n for r in rows], float))) + 1)


class Index:
    """Inverted lists of example vectors with the greatest weight of each block of examples.

    ``sizes`` holds the number of terms of each example, ``term`` and ``weight`` those of all
    examples one after the other; ``terms`` is the number of different terms.
    """

    def __init__(self, keys: list, toxic: np.ndarray, sizes: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int):
        owner = np.repeat(np.arange(len(keys)), sizes)
        # Examples with the same heaviest term stand together, which keeps the bounds low.
        heaviest = np.full(len(keys), terms)
        by_weight = np.argsort(weight, kind="stable")
        heaviest[owner[by_weight]] = term[by_weight]
        order = np.lexsort((toxic, heaviest))
        self.keys, self.toxic = [keys[i] for i in order], toxic[order]
        self.blocks = -(-len(keys) // BLOCK)
        owner = np.argsort(order)[owner]
        place = term * self.blocks + owner // BLOCK
        by_place = np.lexsort((owner, place))
        self.owner, self.weight, place = owner[by_place].astype(np.int32), weight[by_place], place[by_place]
        self.start = np.searchsorted(place, np.arange(terms * self.blocks + 1)).astype(np.int32)
        self.most = np.zeros(terms * self.blocks, np.float32)
        np.maximum.at(self.most, place, self.weight)
        self.most = self.most.reshape(terms, self.blocks)

    def near(self, terms: np.ndarray, weights: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest examples and their cosines, nearest first; examples without a
        common term are none."""
        terms = terms.astype(np.int64)
        bound = weights @ self.most[terms]
        order = np.argsort(-bound, kind="stable")[:np.count_nonzero(bound)]
        scores, at, step = np.zeros(len(self.keys)), 0, FIRST
        while at < len(order):
            blocks = order[at:at + step]
            place = (terms[:, None] * self.blocks + blocks).ravel()
            start, size = self.start[place], self.start[place + 1] - self.start[place]
            ends = np.cumsum(size)
            posting = np.arange(ends[-1]) + np.repeat(start - (ends - size), size)
            scores += np.bincount(self.owner[posting], self.weight[posting] * np.repeat(np.repeat(weights, len(blocks)), size), len(scores))
            at, step = at + len(blocks), 2 * step
            least = np.partition(scores, -min(count, len(scores)))[-min(count, len(scores))]
            order = order[:at + np.count_nonzero(bound[order[at:]] >= least - 1e-5)]
        found = np.argsort(-scores, kind="stable")[:count]
        found = found[scores[found] > 0]
        return found, np.minimum(scores[found], 1.0)

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> int:
        """Share of the toxic examples in steps of ``LEVELS``, nearer ones counting more; -1 if there is none."""
        weights = cosines ** 2
        return int(round(LEVELS * float(weights @ self.toxic[found]) / float(weights.sum()))) if len(found) else -1


def rising(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The share of ``toxic`` at each step, made never to fall from one step to the next by
    joining neighbours; a step without rows takes that of the step before."""
    groups: list[list[float]] = []
    for n, t in zip(counts.tolist(), toxic.tolist()):
        groups.append([n, t, 1])
        while len(groups) > 1 and (not groups[-1][0] or groups[-2][1] * groups[-1][0] >= groups[-1][1] * groups[-2][0]):
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    return np.concatenate([np.full(int(k), t / n if n else 0.0) for n, t, k in groups])


@dataclass
class Model:
    terms: Terms
    index: Index
    chances: np.ndarray  # by vote; the last one is for texts without neighbours


def fitted(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
           most: int = EXAMPLES) -> Model:
    """Learn from the texts of ``most`` labelled keys at most, chosen by their hash. Labels other
    than 0 and 1 are left out. The model's size is bounded by the module's constants."""
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    sample = (labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
              .orderBy(F.xxhash64("key"), "key", "toxic").limit(most))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    examples = stored(texts.join(F.broadcast(sample), "key").select("key", "text", "toxic")
                      .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    terms = telling_terms(examples)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms.vector(x) for x in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([t for t, _ in found], pa.list_(pa.int16())),
                 pa.array([w for _, w in found], pa.list_(pa.float32()))], names=["key", "toxic", "terms", "weights"])

    described = stored(examples.mapInArrow(vectors, f"key {kind}, toxic int, terms array<smallint>, weights array<float>"))
    table = described.orderBy("key", "toxic", "terms").toArrow().combine_chunks()
    index = Index(table["key"].to_pylist(), table["toxic"].to_numpy(), pc.list_value_length(table["terms"]).to_numpy(),
                  pc.list_flatten(table["terms"]).to_numpy().astype(np.int64), pc.list_flatten(table["weights"]).to_numpy(), len(terms.idf))
    shared = spark.sparkContext.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = []
            for key, t, w in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                near, cosines = index.near(np.array(t, np.int64), np.array(w, np.float32), NEIGHBOURS + 1)
                other = np.array([index.keys[i] != key for i in near], bool)
                found.append(index.vote(near[other][:NEIGHBOURS], cosines[other][:NEIGHBOURS]))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column(1)], names=["vote", "toxic"])

    counts, toxics = np.zeros(LEVELS + 2), np.zeros(LEVELS + 2)
    for vote, n, t in (described.mapInArrow(votes, "vote int, toxic int").groupBy("vote")
                       .agg(F.count("*"), F.sum("toxic")).collect()):
        counts[vote], toxics[vote] = n, t
    none = toxics[-1] / counts[-1] if counts[-1] else toxics.sum() / max(counts.sum(), 1)
    return Model(terms, index, np.append(rising(counts[:-1], toxics[:-1]), none))


def scored(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each text from 0 to 1, with the nearest examples as ``evidence``. The score follows
    from the text alone; a missing text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    evidence = pa.list_(pa.struct([("example", pa.string()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, index = shared.value, shared.value.index
        for batch in batches:
            scores, why = [], []
            for data in utf8(batch.column(1)):
                near, cosines = index.near(*model.terms.vector(data))
                scores.append(float(model.chances[index.vote(near, cosines)]))
                why.append([{"example": str(index.keys[i]), "toxic": int(index.toxic[i]), "cosine": float(c)}
                            for i, c in zip(near[:SHOWN], cosines)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(why, evidence)],
                                             names=["key", "score", "evidence"])

    made = docs.select(key, text).mapInArrow(
        score, f"key {kind}, score double, evidence array<struct<example: string, toxic: int, cosine: double>>")
    return made.withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table. A third of the ids is held out: their labels
    are not learnt from."""
    docs = spark.read.parquet(join_path(root, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(join_path(root, "labels.parquet")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = scored(docs, fitted(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
