"""A deduplicated event table that is loaded incrementally in batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup
from footfall.schemas import EVENT_COLUMNS, EVENT_TYPES, to_ddl
from footfall.sources.batch_tables import ClusteredTable, visitor_day_clustering_key


class EventStore:
    """Deduplicated events, partitioned by batch and clustered by day and visitor.

    Adding a batch scans only the existing files that cover its late-arriving and redelivered rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ClusteredTable(
            spark, path, to_ddl(EVENT_TYPES), visitor_day_clustering_key()
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*EVENT_COLUMNS)

    def add(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Insert and return the batch's events that are not already stored, regardless of their age.

        Idempotent: a batch that has already been added is not rewritten.
        """
        if self.table.is_new(batch_id):
            existing = self.table.candidates(batch_df, EVENT_COLUMNS).select(
                *EVENT_COLUMNS
            )
            # Deduplicate the batch first so that a heavily duplicated row does not skew the join.
            self.table.write(
                batch_id, batch_df.select(*EVENT_COLUMNS).distinct().subtract(existing)
            )
        return self.table.read([batch_id]).select(*EVENT_COLUMNS)


def iter_delivery_batches(
    history: DataFrame, deliveries: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Yield `(batch_id, events)` for `history` first, then for each `batch_no` in `deliveries` in order."""
    batch_ids = sorted(
        batch_id for (batch_id,) in deliveries.select("batch_no").distinct().collect()
    )
    yield min([1, *batch_ids]) - 1, history.select(*EVENT_COLUMNS)
    for batch_id in batch_ids:
        yield batch_id, deliveries.where(f"batch_no = {batch_id}").select(
            *EVENT_COLUMNS
        )


def merge_deliveries(
    store: EventStore, history: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Initialize the store with `history`, merge each delivery in order, and return row counts per delivery.

    An inserted event counts as `late` if an earlier batch stored an event with a later timestamp.
    """
    for batch_id, events in iter_delivery_batches(history, deliveries):
        store.add(batch_id, events)

    stored = store.table.read().selectExpr("int(batch) AS batch_no", "timestamp_ms")
    insert_stats = stored.groupBy("batch_no").agg(
        F.expr("count(*) AS added"), F.expr("max(timestamp_ms) AS latest")
    )
    received_counts = deliveries.groupBy("batch_no").agg(F.expr("count(*) AS received"))
    prior_batches_window = (
        "ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    batch_stats = Lookup.of(
        received_counts.join(insert_stats, "batch_no", "full").selectExpr(
            "batch_no",
            "received",
            "zeroifnull(added) AS inserted",
            "zeroifnull(sum(added) OVER (ORDER BY batch_no)) AS table_rows",
            f"max(latest) OVER ({prior_batches_window}) AS reached",
        )
    ).where("received IS NOT NULL")
    late_counts = (
        batch_stats.join(stored, ["batch_no"])
        .where("timestamp_ms < reached")
        .groupBy("batch_no")
        .count()
    )
    return batch_stats.frame.join(late_counts, "batch_no", "left").selectExpr(
        "batch_no",
        "received",
        "inserted",
        "received - inserted AS skipped",
        "zeroifnull(count) AS late",
        "table_rows",
    )
