"""Streaming jobs over raw events.

These jobs use no watermark: late events are always processed, and deduplication covers the full
history. The required state is persisted in tables under each job's folder, so executor state does not
grow over time.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.calendar import utc_date
from footfall.operators.sessions import (
    HAS_VISITOR_AND_TIMESTAMP,
    number_spans,
    session_fragments,
)
from footfall.plans.event_store import EventStore
from footfall.plans.feature_store import FeatureStore
from footfall.settings import DEFAULTS, Settings
from footfall.sources.batch_tables import (
    UpsertTable,
    visitor_clustering_key,
    visitor_day_clustering_key,
)
from footfall.streaming.feeds import StreamingJob


class _ForeachBatchJob(StreamingJob):
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    @abstractmethod
    def process(self, events_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. On restart, Spark replays an interrupted batch with the same batch ID."""


class EventIngest(_ForeachBatchJob):
    """Appends deduplicated events to a table exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.store = EventStore(spark, f"{folder}/events")

    def process(self, events_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_id, events_df)

    def read(self) -> DataFrame:
        return self.store.read().withColumn("event_date", utc_date())


class BotAlerts(_ForeachBatchJob):
    """Emits one alert per visitor and UTC day above the bot threshold, with the time it was crossed.

    New events are merged into a stored event count and the earliest timestamps for each visitor and day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self.threshold = settings.bot_threshold
        self.store = EventStore(spark, f"{folder}/events")
        schema = (
            "visitorid bigint, event_date date, events bigint, earliest array<bigint>"
        )
        clustering_key = visitor_day_clustering_key("earliest[0]")
        self.days = UpsertTable(
            spark,
            f"{folder}/alerts",
            schema,
            ["visitorid", "event_date"],
            clustering_key,
        )

    def process(self, events_df: DataFrame, batch_id: int) -> None:
        if not self.days.log.is_new(batch_id):
            return
        key_cols = self.days.key
        max_timestamps = self.threshold + 1
        new_df = self.store.add(
            batch_id, events_df.where(HAS_VISITOR_AND_TIMESTAMP)
        ).withColumn("event_date", utc_date())
        new_df = new_df.selectExpr(
            *key_cols, "timestamp_ms", "array(timestamp_ms) AS earliest"
        )
        # Tasks shuffle only partial counts and the earliest events per key, so crawlers do not create hot keys.
        counts_df = new_df.groupBy(*key_cols).agg(F.expr("count(*) AS events"))
        event_rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("timestamp_ms")
        )
        earliest_df = (
            new_df.withColumn("place", event_rank)
            .where(f"place <= {max_timestamps}")
            .select(*key_cols, "earliest")
        )
        merged_df = (
            self.days.matching(new_df, key_cols)
            .unionByName(counts_df, allowMissingColumns=True)
            .unionByName(earliest_df, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.expr("sum(events) AS events"),
                F.expr(
                    f"slice(sort_array(flatten(collect_list(earliest))), 1, {max_timestamps}) AS earliest"
                ),
            )
        )
        self.days.apply(batch_id, merged_df)

    def read(self) -> DataFrame:
        # Counts only increase, so it is safe to filter on the threshold before selecting the latest version.
        alerts_df = self.days.latest(
            self.days.versions().where(f"events > {self.threshold}")
        )
        crossed_at = f"timestamp_millis(earliest[{self.threshold}]) AS crossed_at"
        return alerts_df.selectExpr(*self.days.key, "events", crossed_at)


class LiveSessions(_ForeachBatchJob):
    """Maintains each visitor's sessions, including open ones. A late event that bridges two sessions merges them."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self.gap_seconds = settings.session_gap_seconds
        self.store = EventStore(spark, f"{folder}/events")
        schema = "visitorid bigint, start_ms bigint, end_ms bigint, events bigint, purchased int"
        self.sessions = UpsertTable(
            spark,
            f"{folder}/sessions",
            schema,
            ["visitorid", "start_ms"],
            visitor_clustering_key(),
        )

    def process(self, events_df: DataFrame, batch_id: int) -> None:
        if not self.sessions.log.is_new(batch_id):
            return
        new_df = self.store.add(batch_id, events_df.where(HAS_VISITOR_AND_TIMESTAMP))
        existing_df = self.sessions.matching(new_df, ["visitorid"])
        spans_df = existing_df.selectExpr("*", "true AS stored").unionByName(
            session_fragments(new_df, self.gap_seconds).selectExpr(
                "*", "false AS stored"
            )
        )
        merged_df = (
            number_spans(spans_df, self.gap_seconds)
            .groupBy("visitorid", "session_no")
            .agg(
                F.expr("min(start_ms) AS first_ms"),
                F.expr("max(end_ms) AS end_ms"),
                F.expr("sum(events) AS events"),
                F.expr("max(purchased) AS purchased"),
                F.expr("collect_list(if(stored, start_ms, NULL)) AS old_starts"),
                F.expr("bool_and(stored) AS unchanged"),
            )
        )
        # Upsert each changed session under its new start time, and write tombstones for the superseded keys.
        changes_df = (
            merged_df.where("NOT unchanged")
            .selectExpr(
                "*", "explode(array_union(array(first_ms), old_starts)) AS start_ms"
            )
            .selectExpr(*existing_df.columns, "start_ms != first_ms AS deleted")
        )
        self.sessions.apply(batch_id, changes_df)

    def read(self) -> DataFrame:
        timestamp_exprs = (
            "timestamp_millis(start_ms) AS start_time",
            "timestamp_millis(end_ms) AS end_time",
        )
        return self.sessions.read().selectExpr(
            "visitorid", *timestamp_exprs, "events", "purchased"
        )


class LiveFeatures(_ForeachBatchJob):
    """Maintains one feature row per non-bot visitor. Visitors later flagged as bots are permanently removed."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self.store = FeatureStore(spark, folder, settings)

    def process(self, events_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_id, events_df)

    def read(self) -> DataFrame:
        return self.store.read()
