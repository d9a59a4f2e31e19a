"""DuckDB SQL reference queries for feature diagnostics."""

from footfall.queries.events_sql import cleaning_ctes
from footfall.queries.visitors_sql import feature_ctes
from footfall.schemas import FEATURE_COLUMNS
from footfall.settings import DEFAULTS

_MODEL_FEATURES = [
    name for name in FEATURE_COLUMNS if name not in DEFAULTS.excluded_features
]


def present(name: str) -> str:
    """Return SQL that replaces a column's non-finite values with null.

    Avoids `isnan`, which DuckDB may optimise away because Parquet statistics omit NaN.
    """
    return f"if(isfinite({name}), {name}::DOUBLE, NULL)"


def _cells(features: list[str], table: str = "visitor_profiles") -> str:
    """Build a `cells` CTE that unpivots `table` to one row per visitor and feature. `x` is null if missing."""
    names = ", ".join(map(repr, features))
    values = ", ".join(map(present, features))
    return f"""cells AS (
        SELECT visitorid, purchased, unnest([{names}]) AS feature, unnest([{values}]) AS x,
            unnest(range({len(features)})) AS column_no
        FROM {table})"""


def _z_score(name: str) -> str:
    x = present(name)
    scaled = f"({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER ()"
    return f"if(min({x}) OVER () = max({x}) OVER (), 0 * {x}, {scaled}) AS {name}"


DESCRIBE_FEATURES = f"""
WITH {_cells(_MODEL_FEATURES)}
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM cells GROUP BY feature"""

_CORRELATIONS = f"""
WITH {_cells(_MODEL_FEATURES)},
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.column_no < b.column_no AS in_order,
        count(a.x + b.x) AS n, nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (visitorid) GROUP BY 1, 2, 3)"""

CORRELATION_MATRIX = (
    f"{_CORRELATIONS} SELECT feature_a, feature_b, n, r FROM correlations"
)

HIGH_CORRELATIONS = f"""{_CORRELATIONS}
SELECT feature_a, feature_b, r FROM correlations WHERE in_order AND abs(r) > 0.85"""

STANDARDIZE = f"SELECT visitorid, {', '.join(map(_z_score, _MODEL_FEATURES))} FROM visitor_profiles"

LABEL_LEAK_AUDIT = f"""
WITH {_cells(FEATURE_COLUMNS)},
ranked AS (
    SELECT *, x IS NOT NULL AND purchased = 1 AS buyer,
        rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mid_rank
    FROM cells),
areas AS (
    SELECT feature, count(x) AS n, count(*) FILTER (buyer) AS buyers,
        (sum(mid_rank) FILTER (buyer) - buyers * (buyers + 1) / 2) / nullif(buyers * (n - buyers), 0) AS auc
    FROM ranked GROUP BY feature)
SELECT feature, n, auc, coalesce(auc IN (0, 1), false) AS separates,
    feature IN ('total_trans', 'c2p', 'trans_rate') AS excluded
FROM areas"""

FEATURE_DRIFT = f"""
WITH {cleaning_ctes()}, {feature_ctes()},
both_shops AS (
    (WITH {_cells(_MODEL_FEATURES)} SELECT feature, x::FLOAT AS x, 0 AS applied FROM cells)
    UNION ALL
    (WITH {_cells(_MODEL_FEATURES, "features")} SELECT feature, x::FLOAT, 1 FROM cells)),
shares AS (
    SELECT feature, applied,
        sum(applied) OVER rising / sum(applied) OVER whole AS applied_share,
        sum(1 - applied) OVER rising / sum(1 - applied) OVER whole AS fitted_share
    FROM both_shops WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY x))
SELECT feature, count(*) FILTER (applied = 0) AS fitted_rows, count(*) FILTER (applied = 1) AS applied_rows,
    max(abs(applied_share - fitted_share)) AS distance
FROM shares GROUP BY feature"""
