"""Per-visitor behaviour features and the purchase label.

Features are built in two steps. `visitor_activity` aggregates events into counts and sums that depend only
on that visitor, so they can be stored and refreshed. `derive_features` turns those aggregates into features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import DAY_MS
from footfall.functions.funnel import (
    CART,
    TRANSACTION,
    VIEW,
    any_purchase,
    count_events,
)
from footfall.operators.cleaning import ScreenedEvents, with_time_columns
from footfall.operators.sessions import mark_session_starts
from footfall.schemas import FEATURE_TYPES
from footfall.settings import DEFAULTS

ACTIVITY_SCHEMA = """
    visitorid bigint, total_views bigint, total_carts bigint, total_trans bigint, total_events bigint,
    timed bigint, hour_sum bigint, hour_squares bigint, weekday_sum bigint, weekend_events bigint,
    session_count bigint, active_days bigint, first_ms bigint, last_ms bigint, max_funnel_depth int,
    unique_items bigint, repeat_item_views bigint"""

# SQL expressions for derived features; the rest are activity columns used as is. Each "+ 1" in a denominator
# is part of the feature definition. Gaps between consecutive events sum to `last_ms - first_ms`.
_FORMULAS = {
    "item_diversity": "unique_items / (total_events + 1)",
    "recency_days": f"(log_end_ms - last_ms) div {DAY_MS}",
    "span_days": f"(last_ms - first_ms) div {DAY_MS} + 1",
    "avg_hour": "try_divide(hour_sum, timed)",
    "hour_std": "sqrt(try_divide(timed * hour_squares - hour_sum * hour_sum, timed * (timed - 1)))",
    "avg_weekday": "try_divide(weekday_sum, timed)",
    "weekend_ratio": "weekend_events / total_events",
    "avg_gap_min": "try_divide(last_ms - first_ms, 60000 * (timed - 1))",
    "events_per_active_day": "total_events / (active_days + 1)",
    "return_visitor": "active_days > 1",
    "v2c": "total_carts / (total_views + 1)",
    "c2p": "total_trans / (total_carts + 1)",
    "events_per_session": "total_events / (session_count + 1)",
    "items_per_session": "unique_items / (session_count + 1)",
    "cart_rate": "total_carts / (total_events + 1)",
    "trans_rate": "total_trans / (total_events + 1)",
    "cart_abandon_rate": "greatest(total_carts - total_trans, 0) / (total_carts + 1)",
}


def visitor_activity(
    events_df: DataFrame, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Aggregate clean events into one row of counts, sums and min/max values per visitor.

    Grouping by (visitor, item) first gives the item counts without a distinct aggregate or `collect_set`.
    """
    # An event starts a new day if the previous one was before midnight, or if it is the first with a timestamp.
    is_new_day = f"coalesce(gap_sec > pmod(timestamp_ms, {DAY_MS}) / 1000D, timestamp_ms IS NOT NULL)"
    additive_aggs = {
        "total_views": count_events(VIEW),
        "total_carts": count_events(CART),
        "total_trans": count_events(TRANSACTION),
        "total_events": F.expr("count(*)"),
        "timed": F.expr("count(timestamp_ms)"),
        "hour_sum": F.expr("sum(hour)"),
        "hour_squares": F.expr("sum(hour * hour)"),
        "weekday_sum": F.expr("sum(weekday)"),
        "weekend_events": F.expr("sum(is_weekend)"),
        "session_count": F.expr("count_if(new_session)"),
        "active_days": F.expr(f"count_if({is_new_day})"),
    }
    visitor_item_df = (
        with_time_columns(mark_session_starts(events_df, gap_seconds))
        .groupBy("visitorid", "itemid")
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in additive_aggs.items()),
            F.expr("min(timestamp_ms) AS first_ms"),
            F.expr("max(timestamp_ms) AS last_ms"),
            F.expr("max(funnel) AS max_funnel_depth"),
        )
    )
    return visitor_item_df.groupBy("visitorid").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in additive_aggs),
        F.expr("min(first_ms) AS first_ms"),
        F.expr("max(last_ms) AS last_ms"),
        F.expr("max(max_funnel_depth) AS max_funnel_depth"),
        F.expr("count(itemid) AS unique_items"),
        F.expr("count_if(itemid IS NOT NULL AND total_views > 1) AS repeat_item_views"),
    )


def derive_features(activity_df: DataFrame, log_end_ms: Column) -> DataFrame:
    """Derive features from `activity_df`, measuring recency from `log_end_ms`. Undefined values default to 0."""
    feature_exprs = (
        f"coalesce(CAST({_FORMULAS.get(name, name)} AS {data_type}), 0) AS {name}"
        for name, data_type in FEATURE_TYPES.items()
    )
    with_log_end_df = activity_df.withColumn("log_end_ms", log_end_ms)
    return with_log_end_df.selectExpr(
        "visitorid", *feature_exprs, "int(total_trans > 0) AS purchased"
    )


def user_features(
    event_log: ScreenedEvents, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Build 26 features and `purchased` per visitor, measuring recency from the latest event in the whole log."""
    return derive_features(
        visitor_activity(event_log.by_visitor(), gap_seconds), event_log.end().scalar()
    )


def purchase_labels(event_log: ScreenedEvents) -> DataFrame:
    """Return each visitor's `purchased` label. Duplicates cannot affect it, so deduplication is skipped."""
    return event_log.where("visitorid IS NOT NULL").per_visitor(
        any_purchase().alias("purchased")
    )


def model_columns(
    features_df: DataFrame, excluded: Sequence[str] = DEFAULTS.excluded_features
) -> list[str]:
    """Return the model input columns in schema order, omitting the key, the label and `excluded`."""
    return [
        name
        for name in features_df.columns
        if name not in ("visitorid", "purchased", *excluded)
    ]


def leak_free_features(
    event_log: ScreenedEvents, gap_seconds: int = DEFAULTS.session_gap_seconds
) -> DataFrame:
    """Build model features from non-transaction events and the label from transactions only.

    Dropping the transaction counts is not enough: funnel depth and every ratio over all events
    would still leak the label.
    """
    is_purchase = F.col("event").eqNullSafe(TRANSACTION)
    features_df = user_features(event_log.where(~is_purchase), gap_seconds)
    buyers_df = purchase_labels(event_log.where(is_purchase))
    labelled_df = features_df.select("visitorid", *model_columns(features_df)).join(
        buyers_df, "visitorid", "left"
    )
    return labelled_df.fillna({"purchased": 0})
