"""Sessionisation of visitor events. A session ends when inactivity exceeds the session gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import period_index
from footfall.functions.funnel import (
    CART,
    TRANSACTION,
    VIEW,
    any_purchase,
    count_events,
    funnel_stage,
)
from footfall.settings import DEFAULTS

HAS_VISITOR_AND_TIMESTAMP = "visitorid IS NOT NULL AND timestamp_ms IS NOT NULL"


def mark_session_starts(
    events_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Add `gap_sec`, the time since the visitor's previous event, and `new_session`.

    Expects clean events: the bot filter caps the number of timestamped events per visitor. Events with a null
    timestamp are uncapped, but each is its own session, so they are salted into separate window partitions.
    """
    salted_df = events_df.withColumn(
        "_lane", F.expr("if(timestamp_ms IS NULL, hash(*), NULL)")
    )
    visitor_window = Window.partitionBy("visitorid", "_lane").orderBy("timestamp_ms")
    gap_ms = F.col("timestamp_ms") - F.lag("timestamp_ms").over(visitor_window)
    return (
        salted_df.withColumn("gap_sec", gap_ms / 1000.0)
        .withColumn(
            "new_session", F.expr(f"gap_sec IS NULL OR gap_sec > {gap_seconds}")
        )
        .drop("_lane")
    )


def number_sessions(
    events_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Add a 1-based `session_no` per visitor to clean events, dropping those without a visitor or timestamp."""
    flagged_df = mark_session_starts(
        events_df.where(HAS_VISITOR_AND_TIMESTAMP), gap_seconds
    )
    # The default range frame gives events with equal timestamps the same session number.
    visitor_window = Window.partitionBy("visitorid").orderBy("timestamp_ms")
    return flagged_df.withColumn(
        "session_no", F.count_if("new_session").over(visitor_window).cast("int")
    )


def session_table(
    events_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Aggregate clean events into one row per session with its start, end, counts and deepest funnel stage."""
    sessionised_df = number_sessions(events_df, gap_seconds)
    return sessionised_df.groupBy("visitorid", "session_no").agg(
        F.expr("timestamp_millis(min(timestamp_ms)) AS start_time"),
        F.expr("timestamp_millis(max(timestamp_ms)) AS end_time"),
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT itemid) AS unique_items"),
        F.zeroifnull(F.max(funnel_stage())).alias("funnel_depth"),
    )


def cart_outcomes(
    events_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Return the conversion outcome for each visitor and carted item in the clean events.

    An item converts on its first transaction at or after its first add-to-cart event. `outcome` is
    `same_session`, `later_session` or `abandoned`.
    """
    # A visitor's session numbers increase over time, so the earliest event also has the lowest one.
    first_cart_template = (
        f"min(if(event = '{CART}', {{}}, NULL)) OVER (PARTITION BY visitorid, itemid)"
    )
    purchase_filter = (
        f"FILTER (WHERE event = '{TRANSACTION}' AND timestamp_ms >= carted_ms)"
    )
    outcome_expr = f"""CASE min(session_no) {purchase_filter} = cart_session
        WHEN true THEN 'same_session' WHEN false THEN 'later_session' ELSE 'abandoned' END"""
    return (
        number_sessions(events_df, gap_seconds)
        .withColumn("carted_ms", F.expr(first_cart_template.format("timestamp_ms")))
        .withColumn("cart_session", F.expr(first_cart_template.format("session_no")))
        .where("itemid IS NOT NULL AND carted_ms IS NOT NULL")
        .groupBy("visitorid", "itemid", "carted_ms", "cart_session")
        .agg(
            count_events(CART).alias("cart_events"),
            F.expr("timestamp_millis(carted_ms) AS carted_at"),
            F.expr(
                f"count_if(event = '{VIEW}' AND timestamp_ms <= carted_ms) AS prior_views"
            ),
            F.expr(
                f"timestamp_millis(min(timestamp_ms) {purchase_filter}) AS bought_at"
            ),
            F.expr(f"{outcome_expr} AS outcome"),
        )
        .drop("carted_ms", "cart_session")
    )


def session_fragments(
    events_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Aggregate deduplicated events into one span per visitor and time bucket, sized by the session gap.

    A visitor's events in one bucket always share a session, so even a crawler produces few rows per day.
    """
    time_bucket = period_index(gap_seconds * 1000 + 1).alias("stretch")
    spans_df = (
        events_df.where(HAS_VISITOR_AND_TIMESTAMP)
        .groupBy("visitorid", time_bucket)
        .agg(
            F.expr("min(timestamp_ms) AS start_ms"),
            F.expr("max(timestamp_ms) AS end_ms"),
            F.expr("count(*) AS events"),
            any_purchase().alias("purchased"),
        )
    )
    return spans_df.drop("stretch")


def number_spans(
    spans_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Assign the same `session_no` to a visitor's spans that overlap or are at most `gap_seconds` apart."""
    visitor_window = Window.partitionBy("visitorid").orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "_opens", F.col("start_ms") - prev_max_end > gap_seconds * 1000
    )
    return flagged_df.withColumn(
        "session_no", F.count_if("_opens").over(visitor_window)
    ).drop("_opens")
