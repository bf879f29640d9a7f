"""Sequence patterns with the caller's own conditions.

Each pattern has a time limit, so all that decides about an event lies within that limit of
it. Every key's events are therefore cut into spans of time, and the few events near an edge
also go to the neighbouring span. An ordinary window over each span then finds exactly what a
window over the key's whole history would, and a key with a third of all events is still
spread over many tasks.

``events`` are rows with whole seconds in ``time`` and an order number in ``seq``; they are
ordered by time, then number. Conditions are columns or SQL text over the events' columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div

SPAN = 600  # seconds in one span at least; longer limits get longer spans


def _condition(c: Column | str) -> Column:
    """True or false: an unknown condition does not hold."""
    return F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False))


def _spans(events: DataFrame, keys: Sequence[str], time: str, seq: str, within: int,
           ahead: bool) -> tuple[DataFrame, WindowSpec]:
    """Events with ``_span``, and ``_own`` false where an event is only there for its neighbours:
    those before it, or with ``ahead`` those after it. Also the window over each span."""
    width = max(SPAN, 4 * within)
    span, place = floor_div(time, width), F.pmod(F.col(time), F.lit(width))
    near = place < within if ahead else place >= width - within
    other = F.when(near, span + (-1 if ahead else 1))
    spans = F.array_compact(F.array(span, other))
    dealt = events.select("*", F.posexplode(spans).alias("_at", "_span")).withColumn("_own", F.col("_at") == 0).drop("_at")
    return dealt, Window.partitionBy(*keys, "_span").orderBy(time, seq)


def match_adjacent(events: DataFrame, keys: Sequence[str], steps: Sequence[Column | str], within: int,
                   time: str = "ts", seq: str = "seq") -> DataFrame:
    """Events that complete ``steps``: directly adjacent events of a key, one for each condition
    in turn, the last less than ``within`` seconds after the first. Matches may overlap. Adds
    ``first``, the event that began the match."""
    dealt, order = _spans(events, keys, time, seq, within, ahead=False)
    whole = F.struct(*events.columns)
    hits = [F.lag(_condition(step), len(steps) - 1 - i).over(order) if i < len(steps) - 1 else _condition(step)
            for i, step in enumerate(steps)]
    found = dealt.select("*", *[h.alias(f"_hit{i}") for i, h in enumerate(hits)],
                         (F.lag(whole, len(steps) - 1).over(order) if len(steps) > 1 else whole).alias("first"))
    for i in range(len(steps)):
        found = found.where(f"_hit{i}")
    return found.where(F.col("_own") & (F.col(time) - F.col(f"first.{time}") < within)).select(*events.columns, "first")


def match_followed_by(events: DataFrame, keys: Sequence[str], steps: Sequence[Column | str], within: int,
                      time: str = "ts", seq: str = "seq") -> DataFrame:
    """Every event that meets the first condition, with the events that follow it: the next one
    of its key that meets the second condition, after that the next that meets the third, and so
    on, whatever lies between. Adds ``next``, an array of these events, or null unless the last
    of them comes less than ``within`` seconds after the first event."""
    dealt, order = _spans(events, keys, time, seq, within, ahead=True)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    whole = F.struct(*events.columns)
    chain = dealt
    for i, step in reversed(list(enumerate(steps[1:]))):
        rest = F.array(whole) if i == len(steps) - 2 else F.when(F.col("_next").isNotNull(), F.concat(F.array(whole), F.col("_next")))
        chain = chain.withColumn("_next", F.first(F.when(_condition(step), F.struct(rest.alias("events"))), ignorenulls=True).over(later)["events"])
    last = F.element_at("_next", -1)[time]
    return (chain.where(F.col("_own") & _condition(steps[0]))
            .select(*events.columns, F.when(last - F.col(time) < within, F.col("_next")).alias("next")))


def match_series(events: DataFrame, keys: Sequence[str], each: Column | str, then: Column | str,
                 at_least: int, within: int, time: str = "ts", seq: str = "seq") -> DataFrame:
    """Events that meet ``then`` directly after an unbroken series of events that meet ``each``,
    with at least ``at_least`` of the series less than ``within`` seconds before. Adds
    ``series_count`` and ``series_start``, the number of those and the time of the earliest."""
    dealt, order = _spans(events, keys, time, seq, within, ahead=False)
    # Events between two breaks have as many breaks before them.
    breaks = F.sum((~_condition(each)).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = Window.partitionBy(*keys, "_span", "_run").orderBy(time).rangeBetween(-(within - 1), 0)
    one = F.when(_condition(each) & ~_condition(then), F.col(time))
    found = (dealt.withColumn("_run", F.coalesce(breaks, F.lit(0)))
             .withColumn("series_count", F.count(one).over(run)).withColumn("series_start", F.min(one).over(run)))
    return (found.where(F.col("_own") & _condition(then) & (F.col("series_count") >= at_least))
            .select(*events.columns, "series_count", "series_start"))
