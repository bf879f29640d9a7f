"""Remove runs of lines that documents share, with a suffix array over line ids.

Suffixes of all documents are ranked by their first 1, 2, 4... lines (prefix doubling): the
rank of twice as many lines follows from the ranks of two halves. Suffixes with a common
prefix are neighbours in that order, so an interval of them is a repeated run. All steps are
DataFrame operations; lines that occur once drop out at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.session import join_path

PLACE = ["doc_id", "line"]


def line_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0), its ``rank`` for now (a hash of its text) and the
    characters ``before`` and up to its end, ``upto``, each line's feed included."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "said"))
    size = F.char_length("said") + 1
    upto = F.sum(size).over(Window.partitionBy("doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    return lines.select("doc_id", "line", F.xxhash64("said").alias("rank"), (upto - size).alias("before"), upto.alias("upto"))


def candidate_runs(lines: DataFrame, least: int) -> DataFrame:
    """The shortest runs with at least ``least`` characters, forward from each line and back
    from each line: ``doc_id``, ``line`` and ``length``. They cover any longer run whole."""
    by = Window.partitionBy("doc_id")
    # Lines that begin (or end) less than `least` characters away, and then the next one.
    forward = F.count("*").over(by.orderBy("before").rangeBetween(0, least - 1))
    back = F.count("*").over(by.orderBy("upto").rangeBetween(1 - least, 0))
    total = F.max("upto").over(by)
    found = lines.select(*PLACE, "before", "upto", total.alias("total"), forward.alias("forward"), back.alias("back"))
    ahead = F.when(F.col("total") - F.col("before") >= least, F.struct("line", F.col("forward").alias("length")))
    behind = F.when(F.col("upto") >= least, F.struct((F.col("line") - F.col("back") + 1).alias("line"), F.col("back").alias("length")))
    return (found.select("doc_id", F.explode(F.array_distinct(F.array_compact(F.array(ahead, behind)))).alias("run"))
            .select("doc_id", "run.line", "run.length").distinct())


def doubled(ranks: DataFrame, reach: int) -> DataFrame:
    """Ranks by ``2 * reach`` lines from ranks by ``reach``; suffixes that share such a prefix
    with no other drop out. Ranks grow in the order of the two halves' ranks."""
    second = F.max("rank").over(Window.partitionBy("doc_id").orderBy("line").rangeBetween(reach, reach))
    halves = stored(ranks.select(*PLACE, "rank", second.alias("second")).where("second is not null"))
    order = (halves.groupBy("rank", "second").agg(F.count("*").alias("n")).where("n > 1")
             .orderBy("rank", "second").select("rank", "second", F.monotonically_increasing_id().alias("place")))
    return halves.join(stored(order), ["rank", "second"]).select(*PLACE, F.col("place").alias("rank"))


def repeated_runs(docs: DataFrame, least: int) -> DataFrame:
    """Runs of lines that occur before, in an earlier document or line: ``doc_id``, ``line``, ``length``."""
    lines = stored(line_table(docs))
    often = lines.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    ranks = stored(lines.join(often, "rank").select(*PLACE, "rank"))
    waiting = stored(candidate_runs(lines, least))
    longest = waiting.agg(F.max("length")).first()[0] or 0
    later, reach = None, 1
    while reach <= longest:
        # A run is named by the ranks of its first and of its last `reach` lines.
        now = waiting.where(F.col("length").between(reach, 2 * reach - 1))
        named = now.join(ranks.withColumnRenamed("rank", "head"), PLACE)
        if reach > 1:
            tail = ranks.select("doc_id", F.col("line").alias("at"), F.col("rank").alias("tail"))
            named = named.withColumn("at", F.col("line") + F.col("length") - reach).join(tail, ["doc_id", "at"])
        else:
            named = named.withColumn("tail", F.col("head"))
        named = stored(named.select(*PLACE, F.col("length").cast("int").alias("length"), "head", "tail"))
        name = ["length", "head", "tail"]
        first = (named.groupBy(*name).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select(*name, "first"))
        found = named.join(first, name).where(F.struct(*PLACE) != F.col("first")).select(*PLACE, "length")
        later = found if later is None else later.unionByName(found)
        reach *= 2
        if reach <= longest:
            ranks = stored(doubled(ranks, reach // 2))
    return later if later is not None else waiting.select(*PLACE, F.col("length").cast("int").alias("length"))


def without_repeated_lines(docs: DataFrame, least: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all its columns, ``text`` without later copies of repeated line runs.

    A run counts from ``least`` characters on, each line's feed included, so that single
    template lines go too; its first copy, by key and line, stays. A null text stays null; a
    text that loses every line becomes empty. Rows with the same key count as one document.
    ``removed_lines`` is added.
    """
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    runs = repeated_runs(slim, least)
    gone = (runs.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("length") - 1)).alias("line")).distinct()
            .groupBy(F.col("doc_id").alias("__key")).agg(F.collect_list("line").alias("__gone")))
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__gone")
    cut = F.when(F.col("__gone").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    # The list of lines grows with the documents, so it is never broadcast.
    return (docs.join(stored(gone).hint("merge"), F.col(key) == F.col("__key"), "left").withColumn(text, cut)
            .withColumn("removed_lines", F.coalesce(F.size("__gone"), F.lit(0))).drop("__key", "__gone"))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated runs of lines."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    return without_repeated_lines(docs.select("doc_id", "text"))
