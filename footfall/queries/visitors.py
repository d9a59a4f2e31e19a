"""Visitor behaviour queries over `shop_events`, after deduplication and bot removal.

Queries for a subset of features select from the full feature table; Catalyst prunes the unused computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audits, features, sessions, trends
from footfall.operators.cleaning import ScreenedEvents, screen_events
from footfall.plans.loading import publish_features
from footfall.runtime import new_shared_path
from footfall.sources.tables import read_table


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per non-bot visitor, with 26 behaviour features and the purchase label."""
    return publish_features(
        _screened_events(spark, data_dir), new_shared_path(spark, "user_features")
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features without transaction events to prevent label leakage."""
    return features.leak_free_features(_screened_events(spark, data_dir))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of non-bot visitors who made a purchase."""
    return audits.buyer_summary(
        features.purchase_labels(_screened_events(spark, data_dir))
    )


def behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's view, add-to-cart, transaction and total event counts, and the purchase label."""
    return _features(
        spark,
        data_dir,
        "total_views",
        "total_carts",
        "total_trans",
        "total_events",
        "purchased",
    )


def item_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's distinct item count and item diversity ratio."""
    return _features(spark, data_dir, "unique_items", "item_diversity")


def recency_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's recency and activity span in days."""
    return _features(spark, data_dir, "recency_days", "span_days")


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's hour-of-day and day-of-week activity features."""
    return _features(
        spark, data_dir, "avg_hour", "hour_std", "avg_weekday", "weekend_ratio"
    )


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's session count, mean gap between events, active days and events per active day."""
    return _features(
        spark,
        data_dir,
        "session_count",
        "avg_gap_min",
        "active_days",
        "events_per_active_day",
    )


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's returning-visitor flag, maximum funnel depth and count of repeatedly viewed items."""
    return _features(
        spark, data_dir, "return_visitor", "max_funnel_depth", "repeat_item_views"
    )


def funnel_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's conversion, abandonment and per-session ratios."""
    rate_columns = ("cart_rate", "trans_rate", "cart_abandon_rate")
    return _features(
        spark,
        data_dir,
        "v2c",
        "c2p",
        "events_per_session",
        "items_per_session",
        *rate_columns,
    )


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's events with the gap since the previous event and a session-start flag."""
    flagged_events = sessions.mark_session_starts(
        _screened_events(spark, data_dir).by_visitor()
    )
    return flagged_events.select("visitorid", "timestamp_ms", "gap_sec", "new_session")


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, with its start and end times, event and item counts, and funnel depth."""
    return sessions.session_table(_screened_events(spark, data_dir).by_visitor())


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visitor's cart items as purchased in the same session, purchased in a later one, or abandoned."""
    return sessions.cart_outcomes(_screened_events(spark, data_dir).by_visitor())


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and how many returned, viewed, added to cart, purchased or abandoned a cart."""
    return trends.daily_funnel(_screened_events(spark, data_dir).by_visitor())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts by week for each weekly cohort of new visitors."""
    return trends.weekly_retention(_screened_events(spark, data_dir).rows)


def _screened_events(spark: SparkSession, data_dir: str) -> ScreenedEvents:
    return screen_events(read_table(spark, data_dir, "shop_events"))


def _features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return features.user_features(_screened_events(spark, data_dir)).select(
        "visitorid", *columns
    )
