"""Visits: what users do in one go."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.activity import FIRST, LAST, by_interval, stretches

#: A longer pause ends a visit.
VISIT_PAUSE = timedelta(minutes=30)


def event_visits(events: DataFrame, pause: timedelta = VISIT_PAUSE) -> DataFrame:
    """Each user's visits with their first and last event, and how many events and purchases they hold.

    Repeated rows count once; events without a user or a time belong to no visit.
    """
    counted = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    totals = [
        F.count(F.lit(1)).alias("event_count"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchase_count"),
    ]
    intervals = by_interval(counted, "user_id", "ts", pause, totals)
    return stretches(intervals, "user_id", pause, ["event_count", "purchase_count"]).select(
        "user_id", F.col(FIRST).alias("visit_start"), F.col(LAST).alias("visit_end"), "event_count", "purchase_count"
    )
