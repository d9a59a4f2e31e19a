"""Candidate segmentation queries in DuckDB SQL."""

from footfall.queries.diagnostics_sql import present
from footfall.queries.explanations_sql import TREE_SCORES
from footfall.schemas import FEATURE_TYPES, STORED_COMPONENTS

_MEAN_VECTOR = (
    "[" + ", ".join(f"avg(components[{i + 1}])" for i in range(STORED_COMPONENTS)) + "]"
)

_CLUSTER_ASSIGNMENTS = """
assigned AS (
    SELECT k, visitorid, components, purchased, cluster_no AS cluster FROM visitor_vectors, start_centres
    QUALIFY 1 = row_number() OVER (
        PARTITION BY k, visitorid ORDER BY list_distance(components, centre), cluster_no))"""

_CLUSTER_STATS = f"""{_CLUSTER_ASSIGNMENTS},
centroids AS (SELECT k, cluster, {_MEAN_VECTOR} AS centroid FROM assigned GROUP BY k, cluster),
shapes AS (
    SELECT k, cluster, centroid, count(*) AS members, avg(list_distance(components, centroid)) AS spread,
        sum(list_distance(components, centroid) ** 2) AS squares
    FROM assigned JOIN centroids USING (k, cluster) GROUP BY k, cluster, centroid)"""

CLUSTER_INERTIA = f"""
WITH {_CLUSTER_STATS}, whole AS (SELECT {_MEAN_VECTOR} AS middle FROM visitor_vectors)
SELECT k, count(*)::INT AS clusters, sum(squares) AS inertia,
    sum(members * list_distance(centroid, middle) ** 2) AS between_ss,
    CASE WHEN clusters < 2 THEN NULL WHEN inertia = 0 THEN 1
        ELSE (between_ss / (clusters - 1)) / (inertia / (sum(members) - clusters)) END AS calinski_harabasz
FROM shapes, whole GROUP BY k"""

DAVIES_BOULDIN = f"""
WITH {_CLUSTER_STATS},
worst AS (
    SELECT a.k, a.cluster, max((a.spread + b.spread) / list_distance(a.centroid, b.centroid)) AS overlap
    FROM shapes a LEFT JOIN shapes b ON a.k = b.k AND a.cluster <> b.cluster GROUP BY ALL)
SELECT k, count(*)::INT AS clusters, avg(overlap) AS davies_bouldin FROM worst GROUP BY k"""

_LABELLED_CLUSTERS = f"""{_CLUSTER_ASSIGNMENTS},
means AS (
    SELECT k, cluster, count(*) AS visitors, avg(total_views) AS total_views, avg(total_carts) AS total_carts,
        avg(unique_items) AS unique_items, avg(recency_days) AS recency_days,
        avg(session_count) AS session_count, avg(p.purchased) AS purchased
    FROM assigned JOIN visitor_profiles p USING (visitorid) GROUP BY k, cluster),
named AS (
    SELECT *, CASE
        WHEN purchased > 0.5 THEN 'High-Value Buyers'
        WHEN total_carts > median(total_carts) OVER same_k AND purchased < 0.1 THEN 'Cart Abandoners'
        WHEN total_views > median(total_views) OVER same_k THEN 'Active Browsers'
        ELSE 'Inactive Users' END AS segment
    FROM means WINDOW same_k AS (PARTITION BY k))"""

SEGMENT_LABELS = f"WITH {_LABELLED_CLUSTERS} SELECT * FROM named"

SEGMENT_SIZES = f"""
WITH {_LABELLED_CLUSTERS}
SELECT k, segment, count(*)::INT AS clusters, sum(visitors)::BIGINT AS visitors FROM named GROUP BY ALL"""

_NAN_AS_NULL = ", ".join(
    f"{present(name)} AS {name}"
    for name, dtype in FEATURE_TYPES.items()
    if dtype == "double"
)

WRITE_SEGMENTS_CSV = f"""
WITH {_LABELLED_CLUSTERS}
SELECT p.* REPLACE ({_NAN_AS_NULL}), cluster, segment
FROM visitor_profiles p JOIN assigned USING (visitorid) JOIN named USING (k, cluster) WHERE k = 4"""

SEGMENT_AUDIENCES = f"""
WITH RECURSIVE {TREE_SCORES}, {_CLUSTER_ASSIGNMENTS}
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY round(prob, 9) DESC, visitorid)::INT AS position,
    visitorid, prob
FROM assigned JOIN tree_scores USING (visitorid)
WHERE k = 4 AND purchased = 0 AND model = 'boosted' QUALIFY position <= 100"""
