"""Small tables for the tests. All texts are made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Rows that any operator must bear: nulls, nothing but white space, repeats, marks, accents.
ODD = [None, "", " \n\t ", "one", "one", "é ü ñ 漢字 🙂", "a\x00b\x0bc", "<|endoftext|> &amp; <p>", "x" * 3000, "\n\n\nend\n"]


def prose(rng: random.Random, words: int) -> str:
    """Sentences of invented words, some of them on new lines."""
    out = []
    for i in range(words):
        word = "".join(rng.choice(["an", "ti", "ré", "so", "mu", "Lo"]) for _ in range(rng.randint(1, 4)))
        out.append(word + ("." if rng.random() < 0.12 else ""))
        out.append("\n" if rng.random() < 0.06 else " ")
    return "".join(out)


def corpus(seed: int, count: int = 60) -> list[tuple[int, str | None]]:
    """Documents with exact copies, near copies, shared passages and the odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = list(ODD)
    shared = prose(rng, 40)
    while len(texts) < count:
        kind = rng.randint(0, 4)
        base = rng.choice([t for t in texts if t])
        if kind == 0:
            texts.append(base)
        elif kind == 1:
            words = base.split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 2:
            texts.append(prose(rng, 30) + ".\n" + shared + "\n" + prose(rng, 30))
        else:
            texts.append(prose(rng, rng.randint(1, 200)))
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)
