"""Top-N per group and printable ranking reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``order`` must break every tie so the result is deterministic. Spark plans
    this as a per-task partial top-N (``WindowGroupLimit``) before the shuffle
    by group, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def ranking_report(ranked: DataFrame, group: str, rank_col: str, header: Column,
                   line: Column, separator: str) -> DataFrame:
    """One text block per ``group`` value: the header line, one ``line`` per
    rank in rank order, and the separator line, joined by line feeds.

    The lines of a group are at most the top-N, so collecting them per group
    is bounded by N.
    """
    lines = ranked.select(group, rank_col, line.alias("_line"))
    return (lines.groupBy(group)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(rank_col), F.col("_line"))))
                 .alias("_lines"))
            .select(group, F.concat_ws("\n", header, F.concat_ws("\n", F.col("_lines._line")),
                                       F.lit(separator)).alias("report")))
