"""Deduplicate an event log and filter out bots.

Events are duplicates if they match in every column, including nulls. A bot is a visitor with more than
`threshold` distinct events on one UTC day; events with a null visitor or timestamp are excluded from daily counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import SATURDAY, utc_date, utc_hour, utc_weekday
from footfall.functions.funnel import any_purchase, funnel_stage
from footfall.operators import joins
from footfall.runtime import checkpoint
from footfall.settings import DEFAULTS

# A visitor with more raw rows than this is treated as a hot key and never sent to a single task.
ROWS_PER_VISITOR = 1_000_000
# Per-visitor processing holds several hash tables and sort buffers at once, totaling up to 1 KB per row in the task.
ROWS_PER_TASK = 250_000
SWEEP_THRESHOLDS = (25, 50, 100, 200, 400, 800)


@dataclass(frozen=True)
class ScreenedEvents:
    """An event log with its `bots` filtered out.

    `thinned` is the log after a broadcast anti join against all bots, or only the highest-volume ones if there are
    too many. The remaining `light_bots` are dropped when the log is shuffled by visitor anyway. Unless `is_distinct`
    is set, duplicates remain, because the cheapest way to drop them depends on the next step. `evenly_spread` means
    that no visitor in `thinned` is too large for one task. `raw_rows` is the row count before filtering.
    """

    thinned: DataFrame
    bots: DataFrame
    light_bots: DataFrame | None
    evenly_spread: bool
    raw_rows: int
    is_distinct: bool = False

    @property
    def rows(self) -> DataFrame:
        """All non-bot rows, including anonymous events and duplicates."""
        return self._without_light_bots(self.thinned)

    def where(self, condition: Column | str) -> ScreenedEvents:
        return replace(self, thinned=self.thinned.where(condition))

    def clean(self) -> DataFrame:
        """Return the deduplicated events, including anonymous ones."""
        if self.light_bots is None:
            return self._once(self.thinned)
        return self.by_visitor().union(
            self._once(self.thinned.where("visitorid IS NULL"))
        )

    def by_visitor(self) -> DataFrame:
        """Return the deduplicated events with a non-null visitor, partitioned for per-visitor processing.

        A log without skew is shuffled once, and deduplication and every later window or aggregate
        keyed by the visitor reuse that shuffle. Otherwise each step pre-aggregates on its own keys.
        """
        identified_df = self.thinned.where("visitorid IS NOT NULL")
        if self.evenly_spread:
            return self._once(self._without_light_bots(self.lay_out(identified_df)))
        return self._without_light_bots(self._once(identified_df))

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition rows of this log by visitor, unless a visitor is too large for one task.

        The partition count scales with the row count. By default, Spark would size partitions by compressed bytes, a
        small fraction of the memory the rows need, and never exceed the session's shuffle partition count.
        """
        num_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self.raw_rows / ROWS_PER_TASK),
        )
        return df.repartition(num_partitions, "visitorid") if self.evenly_spread else df

    def per_visitor(self, *aggregates: Column) -> DataFrame:
        """Aggregate by visitor without shuffling the raw log. Anonymous events are grouped into one row.

        The aggregates must be insensitive to duplicates.
        """
        return self._without_light_bots(
            self.thinned.groupBy("visitorid").agg(*aggregates)
        )

    def end(self) -> DataFrame:
        """Return a single row with the latest `timestamp_ms` across all non-bot events."""
        max_timestamp = F.max("timestamp_ms").alias("timestamp_ms")
        return (
            self.thinned if self.light_bots is None else self.per_visitor(max_timestamp)
        ).agg(max_timestamp)

    def _once(self, df: DataFrame) -> DataFrame:
        return df if self.is_distinct else df.distinct()

    def _without_light_bots(self, df: DataFrame) -> DataFrame:
        if self.light_bots is None:
            return df
        # Use a left join and filter: Catalyst may push an anti join down to the raw rows, adding a shuffle.
        bot_lookup = joins.Lookup(
            self.light_bots.withColumn("_is_bot", F.lit(True)), small=False
        )
        return (
            bot_lookup.join(df, ["visitorid"], "left")
            .where("_is_bot IS NULL")
            .drop("_is_bot")
        )


def dedupe_events(events_df: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its number of occurrences in `copies`."""
    return events_df.groupBy(*(f"`{name}`" for name in events_df.columns)).agg(
        F.expr("count(*) AS copies")
    )


def visitor_traffic(
    deduped_df: DataFrame, threshold: int = DEFAULTS.bot_threshold
) -> DataFrame:
    """Compute each visitor's raw and distinct event counts, peak day and number of days over the threshold.

    `deduped_df` is the output of `dedupe_events`. Anonymous events are grouped into one row. Every step
    pre-aggregates, so a crawler does not become a hot key.
    """
    daily_df = (
        deduped_df.groupBy(
            "visitorid",
            F.when(F.expr("visitorid IS NOT NULL"), utc_date()).alias("day"),
        )
        .agg(
            F.expr("count(*) AS events"),
            F.expr("sum(copies) AS copies"),
            any_purchase().alias("purchased"),
        )
        .withColumn("counted", F.expr("if(day IS NULL, 0, events)"))
    )
    return daily_df.groupBy("visitorid").agg(
        F.expr(f"count_if(counted > {threshold}) AS days_over"),
        F.expr("max(counted) AS peak_events"),
        F.expr("min_by(day, struct(-counted, day)) AS peak_date"),
        F.expr("sum(events) AS total_events"),
        F.expr("sum(copies) AS raw_events"),
        F.expr("max(purchased) AS purchased"),
    )


def suspect_traffic(
    events_df: DataFrame, threshold: int = DEFAULTS.bot_threshold
) -> DataFrame:
    """Compute `visitor_traffic` for visitors with over `threshold` raw rows on one date (including the null date).

    The result includes every bot and may include a few false positives. Finding these candidates reads two
    columns, and only their rows are shuffled and deduplicated.
    """
    identified_df = events_df.where("visitorid IS NOT NULL")
    suspects_df = (
        identified_df.groupBy("visitorid", utc_date())
        .count()
        .where(f"count > {threshold}")
    )
    return visitor_traffic(
        dedupe_events(
            joins.bloom_filter_rows(identified_df, suspects_df, ["visitorid"])
        ),
        threshold,
    )


def detect_bots(
    events_df: DataFrame, threshold: int = DEFAULTS.bot_threshold
) -> DataFrame:
    """Return one row per bot, with the traffic statistics that flagged it."""
    bots_df = suspect_traffic(events_df, threshold).where("days_over > 0")
    return bots_df.select(
        "visitorid", "days_over", "peak_events", "peak_date", "total_events"
    )


def screen_events(
    events_df: DataFrame, threshold: int = DEFAULTS.bot_threshold
) -> ScreenedEvents:
    """Detect bots and drop all their events, including those on days within the threshold."""
    return drop_bots(events_df, suspect_traffic(events_df, threshold))


def drop_bots(
    events_df: DataFrame, traffic_df: DataFrame, is_distinct: bool = False
) -> ScreenedEvents:
    """Drop the bots flagged in a `visitor_traffic` result. Events of high-volume bots are never shuffled."""
    is_bot = "days_over > 0"
    is_hot_key = f"raw_events > {ROWS_PER_VISITOR}"
    flagged_df = checkpoint(
        traffic_df.where(f"{is_bot} OR {is_hot_key}").select(
            "visitorid", "days_over", "raw_events"
        )
    )
    num_bots, num_bot_rows, num_hot_non_bots = flagged_df.selectExpr(
        f"count_if({is_bot})",
        f"sum(raw_events) FILTER (WHERE {is_bot})",
        f"count_if(NOT {is_bot})",
    ).first()
    bots_df = flagged_df.where(is_bot)
    heavy_df, light_df = bots_df, None
    if num_bots > joins.BROADCAST_ROWS:
        # At most n bots can each account for 1/n or more of all bot rows, which bounds the broadcast size.
        is_heavy = F.col("raw_events") * joins.BROADCAST_ROWS >= num_bot_rows
        heavy_df = bots_df.where(is_heavy)
        light_df = bots_df.where(~is_heavy).select("visitorid")
    filtered_df = joins.Lookup(heavy_df.select("visitorid"), small=True).join(
        events_df, ["visitorid"], "left_anti"
    )
    return ScreenedEvents(
        filtered_df,
        bots_df.select("visitorid"),
        light_df,
        not num_hot_non_bots,
        events_df.count(),
        is_distinct,
    )


def bot_threshold_sweep(
    events_df: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the visitors, distinct events and buyers that each bot threshold would remove."""
    outcome_exprs = ", ".join(
        f"""struct(
            {threshold} AS threshold,
            count_if(peak_events > {threshold}) AS bots,
            zeroifnull(sum(total_events) FILTER (WHERE peak_events > {threshold})) AS events_removed,
            count_if(peak_events > {threshold} AND purchased = 1) AS buyers_removed)"""
        for threshold in thresholds
    )
    suspects_df = suspect_traffic(events_df, min(thresholds))
    return suspects_df.selectExpr(f"array({outcome_exprs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def with_time_columns(events_df: DataFrame) -> DataFrame:
    """Add each event's UTC time, date, hour, weekday, weekend flag and funnel stage."""
    return events_df.withColumns(
        {
            "event_time": F.timestamp_millis("timestamp_ms"),
            "event_date": utc_date(),
            "hour": utc_hour(),
            "weekday": utc_weekday(),
            "is_weekend": F.when(utc_weekday() >= SATURDAY, 1).otherwise(0),
            "funnel": funnel_stage(),
        }
    )
