"""Mix sources to target weights: flatten their token shares by an exponent, then deal out
whole permutations of each source and part of one more, up to its token budget. All steps
are DataFrame operations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.session import join_path

BLOCKS = 4096  # per source and permutation
POINTS = 15  # exponents tried in one pass over the shares


def exponent(shares: DataFrame, entropy: float | None = None, repeats: float | None = None,
             budget: float | None = None) -> float:
    """The exponent between 0 (even weights) and 1 (weights as they are) that meets the target.

    ``shares`` has a positive ``share`` per source. Weights are ``share ** exponent``,
    normalised. Give ``entropy`` in nats, or ``repeats``, the most often that any source may
    be repeated while ``budget`` times the corpus is dealt out; without a budget the least
    repeated source is dealt out once. Each pass over the shares narrows the bracket.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    low, high = 0.0, 1.0
    log = F.log("share")
    for _ in range(7):
        tries = [low + (high - low) * i / (POINTS + 1) for i in range(1, POINTS + 1)]
        sums = shares.agg(*(f for x in tries for f in (
            F.sum(F.exp(x * log)), F.sum(log * F.exp(x * log)), F.max((x - 1) * log), F.min((x - 1) * log)))).first()
        if sums[0] is None:
            return 1.0
        for i, x in enumerate(tries):
            total, weighted, most, least = sums[4 * i:4 * i + 4]
            if entropy is not None:
                done = math.log(total) - x * weighted / total <= entropy
            else:
                done = (math.exp(most - least) if budget is None else budget * math.exp(most) / total) <= repeats
            if done:
                high = x
                break
            low = x
    return high


def plan(docs: DataFrame, tokens: Column, source: str, key: str, entropy: float | None, repeats: float | None,
         budget: float | None) -> DataFrame:
    """Per source: its ``weight``, how often it is dealt out (``times``, ``full`` of them whole),
    and ``cut``: documents whose hash is at most that are dealt out once more."""
    slim = docs.select(F.col(source).alias("source"), F.xxhash64(key).alias("h"), tokens.alias("tokens"))
    sizes = stored(slim.groupBy("source").agg(F.sum("tokens").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    shares = sizes.withColumn("share", F.col("size") / total)
    x = exponent(shares, entropy, repeats, budget)
    weight = F.pow("share", F.lit(x))
    scale, least = shares.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    times = (F.lit((budget or 0) / (scale or 1)) if budget else F.lit(1 / (least or 1))) * weight / F.col("share")
    dealt = stored(shares.select("source", "size", (weight / (scale or 1)).alias("weight"), times.alias("times"))
                   .withColumn("full", F.floor(F.col("times") + 1e-9).cast("int")))
    # The last permutation ends in one block; only there documents are counted one by one.
    block = F.shiftrightunsigned("h", 52)
    # Hashes are compared as unsigned, in the order of their blocks.
    order = F.col("h").bitwiseXOR(F.lit(-1 << 63))
    more = dealt.select(F.col("source").alias("s"), (F.col("size") * (F.col("times") - F.col("full"))).alias("rest")).where("rest >= 1")
    part = slim.join(more, F.col("source").eqNullSafe(F.col("s"))).select("s", "rest", block.alias("block"), order.alias("h"), "tokens")
    sums = part.groupBy("s", "rest", "block").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("s").orderBy("block"))
    last = (sums.withColumn("before", upto - F.col("tokens")).where("before < rest")
            .groupBy("s").agg(F.max("block").alias("last"), F.max("before").alias("before")))
    inside = part.join(stored(last).withColumnRenamed("s", "s2"), F.col("s").eqNullSafe(F.col("s2")) & (F.col("block") == F.col("last")))
    count = F.sum("tokens").over(Window.partitionBy("s").orderBy("h"))
    cut = (inside.withColumn("upto", F.col("before") + count).where(F.col("upto") - F.col("tokens") < F.col("rest"))
           .groupBy("s").agg(F.max("h").alias("cut")))
    return stored(dealt.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))


def mixed(docs: DataFrame, entropy: float | None = None, repeats: float | None = None, budget: float | None = None,
          tokens: Column | None = None, source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` as often as the target weights ask for, with all their columns.

    ``permutation`` (from 0) tells the copies of a document apart, and ``mix_order`` is its
    place in the mixture, from 0 to 1: sorted by it, any stretch holds the sources at their
    weights. ``tokens`` is a document's size, by default one for each four bytes of text and
    one more. Every source meets its budget to within one document. Rows without a source
    are a source of their own. See ``exponent`` for the targets.
    """
    size = tokens if tokens is not None else F.coalesce(F.octet_length(text), F.lit(0)).cast("long") / 4 + 1
    dealt = plan(docs, size, source, key, entropy, repeats, budget).select(
        F.col("source").alias("__source"), F.struct("times", "full", "cut").alias("__plan"))
    h = F.xxhash64(key).bitwiseXOR(F.lit(-1 << 63))
    copies = F.col("__plan.full") + F.coalesce((h <= F.col("__plan.cut")).cast("int"), F.lit(0))
    joined = docs.join(dealt, F.col(source).eqNullSafe(F.col("__source")), "left").where(copies > 0)
    place = F.shiftrightunsigned(F.xxhash64(key, "permutation"), 11) / float(1 << 53)
    whole = F.col("permutation") < F.col("__plan.full")
    share = F.when(whole, 1.0).otherwise(F.col("__plan.times") - F.col("__plan.full"))
    return (joined.withColumn("permutation", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
            .withColumn("mix_order", (F.col("permutation") + place * share) / F.col("__plan.times"))
            .drop("__source", "__plan"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of the whole ``documents`` table in which no document is left out and none
    occurs more than twice."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    return mixed(docs, repeats=2.0).select("doc_id", "source", "permutation", "mix_order")
