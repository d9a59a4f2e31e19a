"""Column names and data types of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping

EVENT_TYPES = {
    "timestamp_ms": "bigint",
    "visitorid": "bigint",
    "event": "string",
    "itemid": "bigint",
    "transactionid": "bigint",
    "referrer": "string",
}
EVENT_COLUMNS = list(EVENT_TYPES)

# Behaviour features, in the feature table's column order.
FEATURE_TYPES = {
    "total_views": "bigint",
    "total_carts": "bigint",
    "total_trans": "bigint",
    "total_events": "bigint",
    "unique_items": "bigint",
    "item_diversity": "double",
    "recency_days": "bigint",
    "span_days": "bigint",
    "avg_hour": "double",
    "hour_std": "double",
    "avg_weekday": "double",
    "weekend_ratio": "double",
    "session_count": "bigint",
    "avg_gap_min": "double",
    "active_days": "bigint",
    "events_per_active_day": "double",
    "return_visitor": "int",
    "max_funnel_depth": "int",
    "repeat_item_views": "bigint",
    "v2c": "double",
    "c2p": "double",
    "events_per_session": "double",
    "items_per_session": "double",
    "cart_rate": "double",
    "trans_rate": "double",
    "cart_abandon_rate": "double",
}
FEATURE_COLUMNS = list(FEATURE_TYPES)

SEGMENT_TYPES = {
    "visitorid": "bigint",
    **FEATURE_TYPES,
    "purchased": "int",
    "cluster": "int",
    "segment": "string",
}

# Vector dimension in the standard tables `visitor_vectors` and `start_centres`.
STORED_COMPONENTS = 8


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
