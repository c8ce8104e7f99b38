"""Counts and silences, kept up to date while user events stream in late, out of order and more than once.

Nothing depends on the order of arrival: repeated events are recognised by their content, and a late one updates
the hour or interval it belongs to. Spark's checkpointed state holds what is needed for that, and each micro-batch
stores the groups it changed under its id, so a restart neither loses nor repeats an event.

By default no event is ever too late, and the state keeps growing slowly. Where delays are bounded, pass
``late_by`` (such as ``"7 days"``): state older than that is dropped, and later events are ignored. Spark tracks
delays on times with a zone, so the session's zone must then be one without daylight saving, such as UTC.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.activity import FIRST, INTERVAL, LAST, by_interval, with_pauses
from starlens.streaming import keyed_store

#: Rows that agree in these are the same event.
EVENT = ["event_id", "ts", "event_type"]
HOUR_KEY = ["hour_start", "event_type"]
#: A user is quiet after a longer pause.
QUIET_AFTER = timedelta(hours=48)


def _timed(events: DataFrame, late_by: str | None) -> DataFrame:
    timed = events.where(F.col("ts").isNotNull())
    return timed.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", late_by) if late_by else timed


def hourly_counts(events: DataFrame, late_by: str | None = None) -> DataFrame:
    """(hour_start, event_type, event_count): different events per hour and type."""
    return (
        _timed(events, late_by).dropDuplicates(EVENT)
        .groupBy(F.window("ts", "1 hour").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.col("hour.start").cast("timestamp_ntz").alias("hour_start"), "event_type", "event_count")
    )


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return keyed_store.read_newest(spark, table, HOUR_KEY, keyed_store.BATCH, [*HOUR_KEY, "event_count"])


def user_activity(events: DataFrame, quiet_after: timedelta = QUIET_AFTER, late_by: str | None = None) -> DataFrame:
    """Each user's first and last event in every interval of the length ``quiet_after``."""
    known = _timed(events, late_by).where(F.col("user_id").isNotNull())
    return by_interval(known, "user_id", "ts", quiet_after).withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in (INTERVAL, FIRST, LAST)}
    )


def read_quiet_users(spark: SparkSession, table: str, quiet_after: timedelta = QUIET_AFTER) -> DataFrame:
    """(user_id, quiet_since, returned_at): pauses of more than ``quiet_after`` in the stored activity.

    A user who has not returned is quiet once the newest event of any user is that much later than their last.
    """
    columns = ["user_id", INTERVAL, FIRST, LAST]
    activity = keyed_store.read_newest(spark, table, columns[:2], keyed_store.BATCH, columns)
    newest = activity.agg(F.max(LAST)).first()[0]
    until = F.coalesce("following", F.lit(newest).cast("timestamp_ntz"))
    return (
        with_pauses(activity, "user_id")
        .where(until > F.col(LAST) + F.lit(quiet_after))
        .select("user_id", F.col(LAST).alias("quiet_since"), F.col("following").alias("returned_at"))
    )
