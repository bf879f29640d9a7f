"""Format conversations for training and mark what the model should learn to say.

A turn reads ``<turn>role<says>text</turn>``. The three marks are tokens of their own, so
no token reaches over the edge of a text. A text that holds a mark, or a control token of the
vocabulary, gets a backslash inside it (``<\\turn>``), one more if it already has some;
reading back takes one away.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

MARKS = ("<turn>", "<says>", "</turn>")
LEARNED = "assistant"
_TURN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>", re.S)


def vocabulary_text(vocabulary: str | None) -> str:
    """The content of a ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def control_strings(content: str) -> tuple[str, ...]:
    """What texts must not hold as it is: the template's marks and the vocabulary's own control tokens."""
    return (*MARKS, *(t["content"] for t in json.loads(content).get("added_tokens", []) if len(t["content"]) > 1))


@lru_cache(maxsize=8)
def _places(marks: tuple[str, ...], escaped: str) -> re.Pattern:
    """Where the backslash of a mark stands or would stand: after its first character."""
    return re.compile("|".join(rf"(?<={re.escape(m[0])}){escaped}(?=\\*{re.escape(m[1:])})" for m in marks))


def escape(text: str, marks: tuple[str, ...] = MARKS) -> str:
    return _places(marks, "").sub(r"\\", text)


def unescape(text: str, marks: tuple[str, ...] = MARKS) -> str:
    return _places(marks, r"\\").sub("", text)


def render(turns: list[tuple[str, str]], marks: tuple[str, ...] = MARKS) -> tuple[str, list[int]]:
    """The formatted conversation, and the edges of the texts to learn: start, end, start..."""
    parts, edges, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn>{escape(role, marks)}<says>", escape(text, marks)
        if role == LEARNED:
            edges += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, "</turn>"]
        at += len(head) + len(body) + len("</turn>")
    return "".join(parts), edges


@lru_cache(maxsize=2)
def tokenizer(content: str) -> Tokenizer:
    """The tokenizer with the marks as tokens and offsets that keep white space."""
    made = Tokenizer.from_str(content)
    made.add_special_tokens([AddedToken(m, normalized=False) for m in MARKS])
    made.post_processor = processors.ByteLevel(trim_offsets=False)
    return made


def loss_mask(starts: np.ndarray, ends: np.ndarray, edges: list[int]) -> np.ndarray:
    """Which tokens lie inside the texts to learn, by binary search in the sorted edges:
    after an odd number of edges, a position is inside a text."""
    inside = np.searchsorted(np.array(edges, np.int64), starts, side="right") % 2 == 1
    return inside & (ends > starts)


def formatted(turns: DataFrame, vocabulary: str | None = None, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``formatted`` text, ``token_ids``, each token's ``starts``
    and ``ends`` in the text, and its ``loss`` flag.

    ``turns`` has the key, ``turn``, ``role`` and ``text``. Rows are ordered by turn, equal
    turns by role and text; null roles and texts are empty. A conversation is one training
    example, so its own turns (and nothing else) meet in one row. ``vocabulary`` is a
    byte-level ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    content = turns.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    marks = control_strings(content.value)
    schema = pa.schema([("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())),
                        ("ends", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        made = tokenizer(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts, edges = zip(*(render([(t["role"], t["text"]) for t in row], marks) for row in part.column(1).to_pylist()))
                rows = []
                for text, cuts, coded in zip(texts, edges, made.encode_batch(list(texts), add_special_tokens=False)):
                    spans = np.array(coded.offsets, np.int32).reshape(-1, 2)
                    rows.append((text, coded.ids, spans[:, 0], spans[:, 1], loss_mask(spans[:, 0], spans[:, 1], cuts)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, f.type) for c, f in zip(zip(*rows), schema))], names=["key", *schema.names])

    empty = F.lit("")
    whole = (turns.select(F.col(key).alias("key"), F.struct("turn", F.coalesce("role", empty).alias("role"),
                                                            F.coalesce("text", empty).alias("text")).alias("said"))
             .groupBy("key").agg(F.sort_array(F.collect_list("said")).alias("turns")))
    kind = turns.schema[key].dataType.simpleString()
    return whole.mapInArrow(encode, f"key {kind}, formatted string, token_ids array<int>, starts array<int>, "
                                    "ends array<int>, loss array<boolean>").withColumnRenamed("key", key)


def learned_text(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray, marks: tuple[str, ...] = MARKS) -> str:
    """What the loss covers, unescaped: each run of marked tokens is one text."""
    change = np.diff(np.concatenate(([0], loss.astype(np.int8), [0])))
    runs = zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1)
    return "".join(unescape(text[starts[a]:ends[b]], marks) for a, b in runs)


def read_back(examples: DataFrame, vocabulary: str | None = None, key: str = "conv_id") -> DataFrame:
    """Digest what formatted conversations say, read from the output alone: ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed per turn), ``loss_chars``,
    ``loss_sha256`` and ``formatted_chars``. ``vocabulary`` is the one they were formatted with."""
    marks = control_strings(vocabulary_text(vocabulary))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, *arrays in zip(batch.column(1).to_pylist(), *(batch.column(i) for i in (2, 3, 4))):
                turns = [(unescape(r, marks), unescape(t, marks)) for r, t in _TURN.findall(text)]
                said = "".join(f"{r}\n{t}\n" for r, t in turns)
                learned = learned_text(text, *(a.values.to_numpy(zero_copy_only=False) for a in arrays), marks)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["key", *names])

    names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    kind = examples.schema[key].dataType.simpleString()
    return (examples.select(key, "formatted", "starts", "ends", "loss")
            .mapInArrow(read, f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long").withColumnRenamed("key", key))
