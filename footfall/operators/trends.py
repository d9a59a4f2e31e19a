"""Daily funnel and weekly retention metrics for clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import utc_date, utc_weekday
from footfall.functions.funnel import (
    CART,
    TRANSACTION,
    VIEW,
    any_purchase,
    count_events,
)
from footfall.operators.sessions import HAS_VISITOR_AND_TIMESTAMP


def daily_funnel(events_df: DataFrame) -> DataFrame:
    """Count total, returning, viewing, carting, buying and cart-abandoning visitors per UTC day in clean events."""
    daily_activity_df = (
        events_df.where(HAS_VISITOR_AND_TIMESTAMP)
        .groupBy("visitorid", utc_date().alias("event_date"))
        .agg(
            count_events(VIEW).alias("views"),
            count_events(CART).alias("carts"),
            count_events(TRANSACTION).alias("purchases"),
        )
        .withColumn(
            "first_date", F.expr("min(event_date) OVER (PARTITION BY visitorid)")
        )
    )
    return daily_activity_df.groupBy("event_date").agg(
        F.expr("count(*) AS visitors"),
        F.expr("count_if(event_date > first_date) AS returning_visitors"),
        F.expr("count_if(views > 0) AS viewers"),
        F.expr("count_if(carts > 0) AS carters"),
        F.expr("count_if(purchases > 0) AS buyers"),
        F.expr("count_if(carts > purchases) AS abandoners"),
    )


def weekly_retention(events_df: DataFrame) -> DataFrame:
    """Compute weekly active visitors, buyers and retention by first-seen cohort. Weeks start on Monday (UTC)."""
    weekly_activity_df = (
        events_df.where(HAS_VISITOR_AND_TIMESTAMP)
        .groupBy("visitorid", F.date_sub(utc_date(), utc_weekday()).alias("week"))
        .agg(any_purchase().alias("purchased"))
        .withColumn("cohort", F.expr("min(week) OVER (PARTITION BY visitorid)"))
    )
    cohorts_df = weekly_activity_df.groupBy(
        "cohort", F.expr("int(datediff(week, cohort) div 7) AS weeks_later")
    ).agg(F.expr("count(*) AS visitors"), F.expr("sum(purchased) AS buyers"))
    return cohorts_df.selectExpr(
        "*", "visitors / max(visitors) OVER (PARTITION BY cohort) AS retention"
    )
