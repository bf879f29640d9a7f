"""Pack token sequences for training: cut documents that are too long, then fill
sequences by vector best fit under several capacities at once."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.common import stored
from eventlens.session import join_path

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces packed together by one task; more pieces make more groups.
GROUP = 16384
PIECES = "row long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def byte_bpe(content: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE ``tokenizer.json``. Its special
    tokens are recognised inside texts, as the file asks for."""
    spec = json.loads(content)
    # Vocabularies write each byte as a printable character: printable Latin-1 bytes
    # as themselves, the others as the characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def plain_tokenizer(content: str) -> Tokenizer:
    return Tokenizer.from_str(content)


def token_ids(content: str, text: str) -> np.ndarray:
    """The ids of a text. ``tiktoken`` is fast but gives up on white space that runs on for about
    a million characters; ``tokenizers`` has the same ids."""
    try:
        return byte_bpe(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(plain_tokenizer(content).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise ``docs`` and cut them into pieces of at most ``capacity`` tokens.

    Every document ends with id 0. A document that fits is one piece; a longer one
    gives full pieces, the first of them shorter. A null text counts as empty, and a
    repeated row gives its pieces again, told apart by ``row``. Columns: the key,
    ``row``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers).
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for k, (row, value) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                ids = np.append(token_ids(content.value, value.as_py() or ""), 0).astype("<u4")
                n = len(ids)
                ends = [n] if n <= capacity else [*range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip([0, *ends], ends)):
                    at.append(k)
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=["key", "row", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                         F.col(text).alias("text"))
    return (chosen.mapInArrow(cut, f"key {kind.simpleString()}, {PIECES}")
            .withColumnRenamed("key", key))


def best_fit(needs: np.ndarray, capacities: np.ndarray, weights: np.ndarray,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in the bin of each item, largest first.

    ``needs`` has a row per item and a column per resource, as ``capacities`` and
    ``weights``. An item goes to an open bin where every resource suffices: with rule
    ``norm`` the one with the smallest weighted norm of what would be left, with ``dot``
    the one with the largest weighted product of need and residue. Ties go to the oldest
    bin. Raises ValueError for an item that no empty bin can hold.
    """
    if (needs > capacities).any():
        raise ValueError("an item exceeds the capacity of an empty bin")
    scale = weights / np.square(capacities, dtype=float)
    left = np.empty((needs.shape[1], len(needs) + 1))  # of each open bin, by resource
    names = np.empty(len(needs) + 1, np.int64)
    bins, places = np.empty(len(needs), np.int64), np.empty(len(needs), np.int64)
    count = made = 0
    for i in np.lexsort((np.arange(len(needs)), *(-needs.T[::-1]))):
        need, chosen = needs[i], -1
        if count:
            fits = np.flatnonzero((left[:, :count] >= need[:, None]).all(axis=0))
            if len(fits):
                rest = left[:, fits]
                score = (scale @ np.square(rest - need[:, None]) if rule == "norm"
                         else -(scale * need) @ rest)
                best = fits[score == score.min()]
                chosen = int(best[np.argmin(names[best])])
        if chosen < 0:
            chosen, left[:, count], names[count] = count, capacities, made
            count, made = count + 1, made + 1
        bins[i], places[i] = names[chosen], capacities[0] - left[0, chosen]
        left[:, chosen] -= need
        if left[:, chosen].min() <= 0:  # full: the last open bin takes its slot
            count -= 1
            left[:, chosen], names[chosen] = left[:, count], names[count]
    return bins, places


def pack(pieces: DataFrame, capacity: int = 2048, max_documents: int | None = None,
         max_attention: int | None = None, rule: str = "norm",
         weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)) -> DataFrame:
    """Assign each row of ``pieces`` (with a token count ``length``) to a sequence.

    A sequence holds at most ``capacity`` tokens, ``max_documents`` pieces and an
    attention cost (the sum of squared lengths) of ``max_attention``; None leaves only
    what the token capacity implies. ``weights`` weigh tokens, pieces and cost in
    ``best_fit``. Pieces are dealt at random into groups of about ``GROUP``, packed side
    by side, so no task grows with the input and each group leaves about one sequence
    unfilled. Adds ``sequence_id`` and ``offset``; an empty input gives no rows.
    """
    limits = np.array([capacity, max_documents or capacity, max_attention or capacity ** 2], float)
    groups = max(1, -(-pieces.count() // GROUP))

    def fill(table: pa.Table) -> pa.Table:
        length = table["length"].to_numpy().astype(float)
        needs = np.stack([length, np.ones(len(length)), length ** 2], axis=1)
        bins, places = best_fit(needs, limits, np.array(weights), rule)
        first = table["group"][0].as_py() << 32
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(places)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
            .groupBy("group").applyInArrow(fill, f"{fields}, sequence_id long, offset long"))


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its sequence and offset.
    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(token_pieces(docs, path, capacity)), capacity).drop("row")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens from the whole ``documents`` table."""
    return packed_sequences(spark.read.parquet(join_path(root, "documents.parquet")))
