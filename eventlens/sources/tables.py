"""Declared schemas and readers for the raw shop logs.

Nothing is inferred: each log has a fixed schema, and reading with it lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.session import join_path, spread

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": _schema(("seq", L), ("user_id", L), ("item_id", L), ("category_id", I),
                            ("behavior", S), ("ts", L)),
    "access_log_lines": _schema(("line_id", L), ("file_name", S), ("line", S)),
    "ad_click_log": _schema(("seq", L), ("user_id", L), ("ad_id", L), ("province", S),
                            ("city", S), ("ts", L)),
    "live_ad_clicks": _schema(("seq", L), ("arrived_at", TS), ("user_id", L), ("ad_id", L),
                              ("province", S), ("city", S), ("ts", L)),
    "login_log": _schema(("seq", L), ("user_id", L), ("ip", S), ("event_type", S), ("ts", L)),
    "order_log": _schema(("seq", L), ("order_id", L), ("event_type", S), ("tx_id", S), ("ts", L)),
    "receipt_log": _schema(("seq", L), ("tx_id", S), ("pay_channel", S), ("ts", L)),
    "marketing_log": _schema(("seq", L), ("user_id", S), ("behavior", S), ("channel", S),
                             ("ts", L)),
    "feed_messages": _schema(("topic", S), ("kafka_partition", I), ("kafka_offset", L),
                             ("ingest_ts", TS), ("value", S)),
}

# The columns that identify one logical row; a redelivered row repeats them.
IDENTITY: dict[str, list[str]] = {
    "behavior_log": ["seq"],
    "access_log_lines": ["line_id"],
    "ad_click_log": ["seq"],
    "live_ad_clicks": ["seq"],
    "login_log": ["seq"],
    "order_log": ["seq"],
    "receipt_log": ["seq"],
    "marketing_log": ["seq"],
    "feed_messages": ["topic", "kafka_partition", "kafka_offset"],
}


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw log under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def log_rows(spark: SparkSession, root: str, name: str) -> int:
    """Number of rows of a raw log, copies included; Parquet files state it without being read."""
    return read_log(spark, root, name).count()


def distinct_rows(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Keep one row per logical row of log ``name``.

    A redelivered row repeats every column, identity included, so the
    distinct rows over the kept columns are exactly the logical rows; the
    identity columns are always kept. Projecting and filtering before this
    step is safe and keeps the shuffle narrow. ``distinct`` is a hash
    aggregate on all kept columns (keeping the first value of other columns
    instead would need a sort-based aggregate over strings). Long logs are
    dealt out by identity first, so that no task's hash table grows with them;
    a row delivered a huge number of times takes one entry there.
    """
    keys = IDENTITY[name]
    if columns:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    return spread(df, df.count(), *keys).distinct()


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read log ``name``, keep ``columns`` (all when none) and drop copies."""
    return distinct_rows(read_log(spark, root, name), name, *columns)
