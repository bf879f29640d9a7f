"""Result sinks shared by the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """``df`` with a leading ``label`` column (omitted when ``label`` is None),
    so several result streams can share one table."""
    if label is None:
        return df
    return df.select(F.lit(label).alias("label"), *df.columns)


def write_labelled(df: DataFrame, label: str | None, path: str, fmt: str = "parquet",
                   mode: str = "append") -> None:
    """Write a labelled result; partitioned by label so each label's rows can
    be replaced or read on their own."""
    out = labelled(df, label)
    writer = out.write.mode(mode).format(fmt)
    if label is not None:
        writer = writer.partitionBy("label")
    writer.save(path)


def upsert_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace the partitions of ``path`` present in ``df`` and keep the rest
    (dynamic partition overwrite): the latest value per partition wins and a
    retried batch writes the same content again."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
