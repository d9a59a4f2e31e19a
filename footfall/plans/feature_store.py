"""A persisted feature table that is updated incrementally from event batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cleaning import screen_events
from footfall.operators.features import (
    ACTIVITY_SCHEMA,
    derive_features,
    visitor_activity,
)
from footfall.operators.joins import Lookup
from footfall.plans.event_store import iter_delivery_batches
from footfall.runtime import checkpoint, run_concurrently
from footfall.schemas import EVENT_COLUMNS, EVENT_TYPES, to_ddl
from footfall.settings import DEFAULTS, Settings
from footfall.sources.batch_tables import (
    BatchTable,
    ClusteredTable,
    UpsertTable,
    visitor_clustering_key,
)


class FeatureStore:
    """A feature table that always equals `user_features` over all applied events, regardless of batch boundaries.

    Each batch recomputes only the visitors it contains, using their stored events, so duplicates and
    late-arriving events are handled correctly. Events are clustered by visitor, so other visitors' files are
    skipped. Recency changes for every visitor when the log's latest timestamp advances, so it is computed at
    read time; a row with a null `visitorid` tracks the latest anonymous event for that purpose.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark, self.settings = spark, settings
        self.events = ClusteredTable(
            spark, f"{path}/events", to_ddl(EVENT_TYPES), visitor_clustering_key()
        )
        self.anonymous = BatchTable(spark, f"{path}/anonymous", "last_ms bigint")
        self.bots = BatchTable(spark, f"{path}/bots", "visitorid bigint")
        self.activity = UpsertTable(
            spark, f"{path}/activity", ACTIVITY_SCHEMA, ["visitorid"]
        )

    def read(self) -> DataFrame:
        activity = self.activity.read()
        log_end_ms = activity.agg(F.max("last_ms")).scalar()
        return derive_features(activity.where("visitorid IS NOT NULL"), log_end_ms)

    def apply_all(self, history: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Apply `history`, then each `batch_no` in `deliveries` in order, and return the feature table."""
        for batch_id, events in iter_delivery_batches(history, deliveries):
            self.apply(batch_id, events)
        return self.read()

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert the batch's visitors and delete newly detected bots. Reapplying a batch is a no-op.

        The activity table is written last and commits the batch; uncommitted data is not visible to readers.
        """
        if not self.activity.log.is_new(batch_id):
            return
        committed_ids = self.activity.log.batches()
        events = incoming = batch_df.select(*EVENT_COLUMNS).where(
            "visitorid IS NOT NULL"
        )
        history = incoming.limit(0)
        if committed_ids:
            incoming = Lookup.of(self.bots.read(committed_ids)).join(
                incoming, ["visitorid"], "left_anti"
            )
            # Several steps reuse these events, so checkpoint them to scan the stored files only once.
            history = checkpoint(
                self.events.matching(incoming, ["visitorid"], committed_ids).select(
                    *EVENT_COLUMNS
                )
            )
            events = history.union(incoming)
        log = screen_events(events, self.settings.bot_threshold)
        cleaned_events = log.lay_out(checkpoint(log.by_visitor()))

        anonymous = batch_df.where("visitorid IS NULL").selectExpr(
            "timestamp_ms AS last_ms"
        )
        anonymous = anonymous.union(
            self.anonymous.read(committed_ids[-1:]).select("last_ms")
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.events.write(batch_id, cleaned_events.subtract(history)),
                lambda: self.bots.write(batch_id, log.bots.hint("rebalance")),
                lambda: self.anonymous.write(
                    batch_id, anonymous.selectExpr("max(last_ms) AS last_ms")
                ),
            ],
        )
        changes = (
            visitor_activity(cleaned_events, self.settings.session_gap_seconds)
            .unionByName(
                self.anonymous.read([batch_id]).select("last_ms"),
                allowMissingColumns=True,
            )
            .selectExpr("*", "false AS deleted")
            .unionByName(
                log.bots.selectExpr("visitorid", "true AS deleted"),
                allowMissingColumns=True,
            )
        )
        self.activity.apply(batch_id, changes)
