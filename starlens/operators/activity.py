"""Stretches of activity: events of one key that follow each other without a long pause.

Two events in the same interval of the allowed pause's length are never further apart than the pause, so they
belong together. Events are therefore first reduced to one row per key and interval (its first and last time),
map-side. What is left for a key grows with the time it spans, not with its events, so a key that holds most of
the events is no burden. These rows can be combined in any order: late and repeated events need no care.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTERVAL, FIRST, LAST = "interval", "first_at", "last_at"


def by_interval(events: DataFrame, key: str, at: str, pause: timedelta, totals: Sequence[Column] = ()) -> DataFrame:
    """(key, interval, first_at, last_at, *totals): the events of each key and interval in one row."""
    interval = F.window(at, f"{int(pause.total_seconds())} seconds").alias(INTERVAL)
    return (
        events.groupBy(key, interval).agg(F.min(at).alias(FIRST), F.max(at).alias(LAST), *totals)
        .withColumn(INTERVAL, F.col(f"{INTERVAL}.start"))
    )


def with_pauses(intervals: DataFrame, key: str) -> DataFrame:
    """The intervals with the last time before each (``previous``) and the first time after it (``following``)."""
    in_order = Window.partitionBy(key).orderBy(INTERVAL)
    return intervals.withColumns(
        {"previous": F.lag(LAST).over(in_order), "following": F.lead(FIRST).over(in_order)}
    )


def stretches(intervals: DataFrame, key: str, pause: timedelta, totals: Sequence[str] = ()) -> DataFrame:
    """(key, first_at, last_at, *totals): intervals joined unless more than ``pause`` lies between their events."""
    in_order = Window.partitionBy(key).orderBy(INTERVAL)
    starts = F.col("previous").isNull() | (F.col(FIRST) > F.col("previous") + F.lit(pause))
    return (
        with_pauses(intervals, key)
        .withColumn("stretch", F.sum(starts.cast("int")).over(in_order))
        .groupBy(key, "stretch")
        .agg(F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST), *[F.sum(c).alias(c) for c in totals])
        .drop("stretch")
    )
