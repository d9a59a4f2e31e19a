"""Visitor queries in DuckDB SQL."""

from footfall.queries.events_sql import FUNNEL_STAGE, cleaning_ctes

GAP_SECONDS = "(timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY visitorid ORDER BY timestamp_ms)) / 1000"


def feature_ctes(source: str = "clean") -> str:
    """Build CTEs ending in `features`, the feature table for the cleaned events in `source`."""
    return f"""
    paced AS (
        SELECT *, epoch_ms(timestamp_ms) AS event_time, {GAP_SECONDS} AS gap_sec,
            count(*) FILTER (event = 'view') OVER (PARTITION BY visitorid, itemid) AS item_views
        FROM {source} WHERE visitorid IS NOT NULL),
    features AS (
        SELECT visitorid,
            count(*) FILTER (event = 'view') AS total_views,
            count(*) FILTER (event = 'addtocart') AS total_carts,
            count(*) FILTER (event = 'transaction') AS total_trans,
            count(*) AS total_events,
            count(DISTINCT itemid) AS unique_items,
            unique_items / (total_events + 1) AS item_diversity,
            coalesce(((SELECT max(timestamp_ms) FROM {source}) - max(timestamp_ms)) // 86400000, 0)
                AS recency_days,
            coalesce((max(timestamp_ms) - min(timestamp_ms)) // 86400000 + 1, 0) AS span_days,
            coalesce(avg(hour(event_time)), 0) AS avg_hour,
            coalesce(stddev_samp(hour(event_time)), 0) AS hour_std,
            coalesce(avg(isodow(event_time) - 1), 0) AS avg_weekday,
            avg(if(isodow(event_time) >= 6, 1, 0)) AS weekend_ratio,
            count(*) FILTER (gap_sec IS NULL OR gap_sec > 1800) AS session_count,
            coalesce(avg(gap_sec), 0) / 60 AS avg_gap_min,
            count(DISTINCT event_date) AS active_days,
            total_events / (active_days + 1) AS events_per_active_day,
            (active_days > 1)::INT AS return_visitor,
            coalesce(max({FUNNEL_STAGE}), 0) AS max_funnel_depth,
            count(DISTINCT itemid) FILTER (item_views > 1) AS repeat_item_views,
            total_carts / (total_views + 1) AS v2c,
            total_trans / (total_carts + 1) AS c2p,
            total_events / (session_count + 1) AS events_per_session,
            unique_items / (session_count + 1) AS items_per_session,
            total_carts / (total_events + 1) AS cart_rate,
            total_trans / (total_events + 1) AS trans_rate,
            greatest(total_carts - total_trans, 0) / (total_carts + 1) AS cart_abandon_rate,
            (total_trans > 0)::INT AS purchased
        FROM paced GROUP BY visitorid)"""


def _select_features(columns: str) -> str:
    return f"WITH {cleaning_ctes()}, {feature_ctes()} SELECT {columns} FROM features"


USER_FEATURES = _select_features("*")
BEHAVIOR_COUNTS = _select_features(
    "visitorid, total_views, total_carts, total_trans, total_events, purchased"
)
ITEM_DIVERSITY = _select_features("visitorid, unique_items, item_diversity")
RECENCY_SPAN = _select_features("visitorid, recency_days, span_days")
TIME_PROFILE = _select_features(
    "visitorid, avg_hour, hour_std, avg_weekday, weekend_ratio"
)
SESSION_STATS = _select_features(
    "visitorid, session_count, avg_gap_min, active_days, events_per_active_day"
)
ENGAGEMENT = _select_features(
    "visitorid, return_visitor, max_funnel_depth, repeat_item_views"
)
FUNNEL_RATIOS = _select_features(
    "visitorid, v2c, c2p, events_per_session, items_per_session, cart_rate, trans_rate, cart_abandon_rate"
)
BUYER_SUMMARY = _select_features(
    "count(*) AS visitors, count(*) FILTER (purchased = 1) AS buyers, 100 * avg(purchased) AS buyer_pct"
)

LEAK_FREE_FEATURES = f"""
WITH {cleaning_ctes()},
browsing AS (SELECT * FROM clean WHERE event IS DISTINCT FROM 'transaction'), {feature_ctes("browsing")}
SELECT * EXCLUDE (total_trans, c2p, trans_rate, purchased),
    (EXISTS (FROM clean c WHERE c.visitorid = f.visitorid AND event = 'transaction'))::INT AS purchased
FROM features f"""

SESSION_STARTS = f"""
WITH {cleaning_ctes()}
SELECT *, coalesce(gap_sec > 1800, true) AS new_session
FROM (SELECT visitorid, timestamp_ms, {GAP_SECONDS} AS gap_sec FROM clean WHERE visitorid IS NOT NULL)"""


def session_ctes(source: str) -> str:
    """Build CTEs ending in `numbered`, which adds `session_no` to events with a non-null visitor ID and timestamp."""
    return f"""
    paced AS (
        SELECT *, {GAP_SECONDS} AS gap_sec FROM {source}
        WHERE visitorid IS NOT NULL AND timestamp_ms IS NOT NULL),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (gap_sec > 1800) OVER so_far AS session_no
        FROM paced WINDOW so_far AS (PARTITION BY visitorid ORDER BY timestamp_ms))"""


SESSION_TABLE = f"""
WITH {cleaning_ctes()}, {session_ctes("clean")}
SELECT visitorid, session_no::INT AS session_no,
    epoch_ms(min(timestamp_ms)) AS start_time, epoch_ms(max(timestamp_ms)) AS end_time,
    count(*) AS events, count(DISTINCT itemid) AS unique_items,
    coalesce(max({FUNNEL_STAGE}), 0) AS funnel_depth
FROM numbered GROUP BY visitorid, session_no"""

CART_OUTCOMES = f"""
WITH {cleaning_ctes()}, {session_ctes("clean")},
carts AS (
    SELECT visitorid, itemid, count(*) AS cart_events, min(timestamp_ms) AS carted_ms, min(session_no) AS cart_session
    FROM numbered WHERE event = 'addtocart' GROUP BY ALL)
SELECT visitorid, itemid, cart_events, epoch_ms(carted_ms) AS carted_at,
    count(*) FILTER (event = 'view' AND timestamp_ms <= carted_ms) AS prior_views,
    epoch_ms(min(timestamp_ms) FILTER (event = 'transaction' AND timestamp_ms >= carted_ms)) AS bought_at,
    CASE WHEN bought_at IS NULL THEN 'abandoned'
        WHEN bought_at <= epoch_ms(max(timestamp_ms) FILTER (session_no = cart_session)) THEN 'same_session'
        ELSE 'later_session' END AS outcome
FROM carts JOIN numbered USING (visitorid, itemid) GROUP BY visitorid, itemid, cart_events, carted_ms"""

DAILY_FUNNEL = f"""
WITH {cleaning_ctes()},
timed AS (
    SELECT *, min(event_date) OVER (PARTITION BY visitorid) AS first_date,
        sum(CASE event WHEN 'addtocart' THEN 1 WHEN 'transaction' THEN -1 ELSE 0 END)
            OVER (PARTITION BY visitorid, event_date) AS open_carts
    FROM clean WHERE visitorid IS NOT NULL AND event_date IS NOT NULL)
SELECT event_date, count(DISTINCT visitorid) AS visitors,
    count(DISTINCT visitorid) FILTER (first_date < event_date) AS returning_visitors,
    count(DISTINCT visitorid) FILTER (event = 'view') AS viewers,
    count(DISTINCT visitorid) FILTER (event = 'addtocart') AS carters,
    count(DISTINCT visitorid) FILTER (event = 'transaction') AS buyers,
    count(DISTINCT visitorid) FILTER (open_carts > 0) AS abandoners
FROM timed GROUP BY event_date"""

WEEKLY_RETENTION = f"""
WITH {cleaning_ctes()},
timed AS (
    SELECT *, date_trunc('week', min(event_date) OVER (PARTITION BY visitorid))::DATE AS cohort
    FROM clean WHERE visitorid IS NOT NULL AND event_date IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT visitorid) AS size FROM timed GROUP BY cohort)
SELECT cohort, ((event_date - cohort) // 7)::INT AS weeks_later, count(DISTINCT visitorid) AS visitors,
    count(DISTINCT visitorid) FILTER (event = 'transaction') AS buyers, visitors / max(size) AS retention
FROM timed JOIN sizes USING (cohort) GROUP BY 1, 2"""
