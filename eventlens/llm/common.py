"""Shared pieces: intermediate tables in the cluster's shared folder, and
vectorised splitting and hashing of words."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventlens.session import checkpoint_root

#: Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_SLICE = 1 << 18  # bytes hashed at once, so that a very long text needs little memory
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(count - 1, x, np.uint64)))) for x in (_BASE, _BACK))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of the base and of its inverse."""
    return _powers(max(_SLICE, 1 << int(count).bit_length()))


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share. Only a
    purely local session without that setting gets a temporary folder."""
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith(("local[", "local-test")) \
                and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = checkpoint_root(spark)
    return root


def new_path(spark: SparkSession) -> str:
    """A new path in the shared folder, removed when the session's JVM ends."""
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back: later
    steps neither recompute it nor depend on any one executor."""
    path = new_path(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column; a null gives no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield data[a:b]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    parts = []
    while len(data) > _SLICE:
        cut = _SLICE
        while cut < len(data) and not IS_SPACE[data[cut]]:
            cut += 1
        parts.append(_hash_words(data[:cut]))
        data = data[cut:]
    parts.append(_hash_words(data))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _hash_words(data: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(data)
    return range_hashes(data, starts, ends)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of ``values`` that depends on its content alone."""
    power, back = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    # The length is spread before it is added: zeros at the end count too.
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64) * _BASE)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; a shorter text is one run, an empty one none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = words[:count].copy()
    for k in range(1, size):
        total = total * _BASE + words[k:k + count]
    return mix(total + np.uint64(size))


def shingles(data: np.ndarray, size: int) -> np.ndarray:
    """The distinct word shingles of a text as ascending hashes."""
    return distinct(windows(word_hashes(data), size))
