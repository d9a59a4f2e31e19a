"""DuckDB SQL reference queries: batch equivalents of the incremental and streaming jobs' final output."""

from footfall.queries.evaluation_sql import OUTCOME_COUNTS, divide_or_zero
from footfall.queries.events_sql import EVENT_COLUMNS_SQL, cleaning_ctes
from footfall.queries.explanations_sql import TREE_SCORES
from footfall.queries.visitors_sql import USER_FEATURES, feature_ctes, session_ctes

_ARRIVALS = f"""
arrivals AS (
    SELECT {EVENT_COLUMNS_SQL}, 0 AS batch_no FROM shop_events UNION ALL SELECT {EVENT_COLUMNS_SQL}, batch_no FROM event_batches)"""

MERGE_EVENT_BATCHES = f"""
WITH {_ARRIVALS},
stored AS (SELECT timestamp_ms, min(batch_no) AS came_with FROM arrivals GROUP BY {EVENT_COLUMNS_SQL}),
deliveries AS (
    SELECT batch_no, count(*) AS received,
        (SELECT max(timestamp_ms) FROM stored WHERE came_with < batch_no) AS reached
    FROM event_batches GROUP BY batch_no)
SELECT batch_no, received, count(*) FILTER (came_with = batch_no) AS inserted, received - inserted AS skipped,
    count(*) FILTER (came_with = batch_no AND timestamp_ms < reached) AS late, count(*) AS table_rows
FROM deliveries JOIN stored ON came_with <= batch_no GROUP BY batch_no, received"""

REFRESH_USER_FEATURES = f"""
WITH {_ARRIVALS}, {cleaning_ctes("arrivals")}, {feature_ctes()} SELECT * FROM features"""

STREAM_USER_FEATURES = USER_FEATURES

STREAM_INGEST_EVENTS = (
    f"WITH {cleaning_ctes('event_batches')} SELECT * FROM distinct_events"
)

STREAM_BOT_ALERTS = f"""
WITH {cleaning_ctes()}
SELECT visitorid, event_date, count(*) AS events, epoch_ms(list_sort(list(timestamp_ms))[201]) AS crossed_at
FROM distinct_events WHERE visitorid IS NOT NULL AND event_date IS NOT NULL
GROUP BY visitorid, event_date HAVING events > 200"""

STREAM_SESSIONS = f"""
WITH {cleaning_ctes()}, {session_ctes("distinct_events")}
SELECT visitorid, epoch_ms(min(timestamp_ms)) AS start_time, epoch_ms(max(timestamp_ms)) AS end_time,
    count(*) AS events, max(if(event = 'transaction', 1, 0)) AS purchased
FROM numbered GROUP BY visitorid, session_no"""

STREAM_HOURLY_AUDIT = """
SELECT date_trunc('hour', epoch_ms(timestamp_ms)) AS hour_start, count(*) AS events,
    count(*) FILTER (event = 'view') AS views, count(*) FILTER (event = 'addtocart') AS carts,
    count(*) FILTER (event = 'transaction') AS transactions,
    events - views - carts - transactions AS others,
    events - count(visitorid) AS null_visitors, events - count(itemid) AS null_items,
    100 * transactions / events AS purchase_pct
FROM shop_events GROUP BY 1"""

STREAM_SCORE_USERS = f"""
WITH RECURSIVE {TREE_SCORES}
SELECT visitorid, first(cluster_no ORDER BY list_distance(components, centre), cluster_no) AS cluster,
    prob, (prob > 0.5)::INT AS pred
FROM tree_scores JOIN visitor_vectors USING (visitorid), start_centres
WHERE model = 'forest' AND k = 4 GROUP BY visitorid, prob"""

STREAM_MODEL_MONITOR = f"""
SELECT model, count(*) FILTER (label IS NULL OR prob IS NULL) AS unusable, {OUTCOME_COUNTS},
    {divide_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1, avg((prob - label) ** 2) AS brier
FROM (SELECT DISTINCT * FROM model_scores) GROUP BY model"""
