"""Event queries in DuckDB SQL."""

EVENT_COLUMNS_SQL = "timestamp_ms, visitorid, event, itemid, transactionid, referrer"


def cleaning_ctes(source: str = "shop_events") -> str:
    """Build the `distinct_events`, `visitor_days`, `bots` and `clean` CTEs over the raw events in `source`."""
    return f"""
    distinct_events AS (SELECT DISTINCT {EVENT_COLUMNS_SQL}, epoch_ms(timestamp_ms)::DATE AS event_date FROM {source}),
    visitor_days AS (
        SELECT visitorid, event_date, count(*) AS events FROM distinct_events
        WHERE visitorid IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL),
    bots AS (SELECT DISTINCT visitorid FROM visitor_days WHERE events > 200),
    clean AS (SELECT * FROM distinct_events ANTI JOIN bots USING (visitorid))"""


def _fits_bigint(field: str) -> str:
    is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    return (
        f"({field} IS NULL OR {is_integer} AND try_cast({field} AS BIGINT) IS NOT NULL)"
    )


_CSV_RECORDS = f"""
    split AS (
        SELECT file_name, line_no, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM event_csv_lines WHERE line_text <> ''),
    bound AS (
        SELECT file_name, len(l.fields) <= len(h.fields) AS fits,
            l.fields[list_position(h.fields, 'timestamp')] AS millis,
            l.fields[list_position(h.fields, 'visitorid')] AS visitor,
            l.fields[list_position(h.fields, 'event')] AS name,
            l.fields[list_position(h.fields, 'itemid')] AS item,
            l.fields[list_position(h.fields, 'transactionid')] AS purchase,
            l.fields[list_position(h.fields, 'referrer')] AS origin
        FROM split l JOIN split h USING (file_name) WHERE h.line_no = 1 AND l.line_no > 1),
    checked AS (
        SELECT *, fits AND {" AND ".join(map(_fits_bigint, ("millis", "visitor", "item", "purchase")))}
            AND coalesce(try_cast(millis AS BIGINT), 0) BETWEEN -62135596800000 AND 253402300799999
            AS accepted
        FROM bound),
    records AS (
        SELECT file_name, accepted,
            if(accepted, try_cast(millis AS BIGINT), NULL) AS timestamp_ms,
            if(accepted, try_cast(visitor AS BIGINT), NULL) AS visitorid,
            if(accepted, name, NULL) AS event,
            if(accepted, try_cast(item AS BIGINT), NULL) AS itemid,
            if(accepted, try_cast(purchase AS BIGINT), NULL) AS transactionid,
            if(accepted, origin, NULL) AS referrer
        FROM checked)"""

READ_EVENTS_CSV = f"""
WITH {_CSV_RECORDS}
SELECT file_name, accepted, epoch_ms(timestamp_ms) AS event_time,
    visitorid, event, itemid, transactionid, referrer
FROM records"""

CLEAN_EVENTS = f"""
WITH {_CSV_RECORDS}, {cleaning_ctes("records WHERE accepted")}
SELECT epoch_ms(timestamp_ms) AS event_time, * EXCLUDE (timestamp_ms) FROM clean"""

DEDUPE_EVENTS = (
    f"SELECT {EVENT_COLUMNS_SQL}, count(*) AS copies FROM shop_events GROUP BY ALL"
)

DETECT_BOTS = f"""
WITH {cleaning_ctes()}
SELECT visitorid, count(*) AS days_over, max(events) AS peak_events,
    first(event_date ORDER BY events DESC, event_date) AS peak_date,
    (SELECT count(*) FROM distinct_events e WHERE e.visitorid = d.visitorid) AS total_events
FROM visitor_days d WHERE events > 200 GROUP BY visitorid"""

REMOVE_BOTS = f"WITH {cleaning_ctes()} SELECT * FROM clean"

BOT_THRESHOLD_SWEEP = f"""
WITH {cleaning_ctes()},
peaks AS (SELECT visitorid, max(events) AS peak FROM visitor_days GROUP BY ALL),
limits AS (SELECT unnest([25, 50, 100, 200, 400, 800]) AS threshold)
SELECT threshold, count(DISTINCT e.visitorid) AS bots, count(e.visitorid) AS events_removed,
    count(DISTINCT e.visitorid) FILTER (event = 'transaction') AS buyers_removed
FROM limits LEFT JOIN peaks p ON peak > threshold LEFT JOIN distinct_events e ON e.visitorid = p.visitorid
GROUP BY threshold"""

FUNNEL_STAGE = "CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END"

TIME_COLUMNS = f"""
WITH {cleaning_ctes()}
SELECT visitorid, event, itemid, epoch_ms(timestamp_ms) AS event_time, event_date,
    hour(event_time)::INT AS hour, (isodow(event_time) - 1)::INT AS weekday,
    if(isodow(event_time) >= 6, 1, 0) AS is_weekend, {FUNNEL_STAGE} AS funnel
FROM clean"""

EVENT_SUMMARY = f"""
WITH {cleaning_ctes()}
SELECT count(*) AS events, count(DISTINCT visitorid) AS visitors,
    min(event_date) AS first_date, max(event_date) AS last_date,
    100 * avg(if(event = 'transaction', 1, 0)) AS purchase_pct
FROM distinct_events"""

EVENT_BREAKDOWN = f"""
WITH {cleaning_ctes()}
SELECT event, count(*) AS events, rank() OVER (ORDER BY count(*) DESC)::INT AS size_rank
FROM distinct_events WHERE event IS NOT NULL GROUP BY event"""

NULL_AUDIT = """
WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT DISTINCT * FROM shop_events))
SELECT * FROM gaps UNPIVOT (null_count FOR column_name IN (COLUMNS(*))) WHERE null_count > 0"""

DUPLICATE_AUDIT = f"""
SELECT (SELECT count(*) FROM shop_events) - count(*) AS duplicates,
    count(*) FILTER (copies > 1) AS repeated_events, coalesce(max(copies), 0) AS most_copies
FROM ({DEDUPE_EVENTS})"""

CLEANING_SUMMARY = f"""
WITH {cleaning_ctes()}
SELECT (SELECT count(*) FROM shop_events) AS raw_events,
    (SELECT count(*) FROM shop_events) - (SELECT count(*) FROM distinct_events) AS duplicates,
    (SELECT count(*) FROM bots) AS bots,
    (SELECT count(*) FROM distinct_events JOIN bots USING (visitorid)) AS bot_events,
    count(*) AS clean_events, count(DISTINCT visitorid) AS clean_visitors
FROM clean"""
