"""Event types and expressions for the purchase funnel. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
CART = "addtocart"
TRANSACTION = "transaction"


def funnel_stage() -> Column:
    """Return 1 for a view, 2 for an add-to-cart, 3 for a transaction and null for any other event."""
    return F.expr(
        f"CASE event WHEN '{VIEW}' THEN 1 WHEN '{CART}' THEN 2 WHEN '{TRANSACTION}' THEN 3 END"
    )


def count_events(event_type: str) -> Column:
    """Aggregate function: count the events of type `event_type`."""
    return F.expr(f"count_if(event = '{event_type}')")


def any_purchase() -> Column:
    """Aggregate function: return 1 if the group contains a transaction, otherwise 0."""
    return F.expr(f"max(int(event <=> '{TRANSACTION}'))")
