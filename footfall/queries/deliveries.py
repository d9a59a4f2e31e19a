"""Incremental table updates from numbered batches or a stream.

The streaming queries replay a stored table through a job and return its output once all input is processed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.models.trees import FOREST, load_tree_models
from footfall.operators.kmeans import load_centres
from footfall.plans.event_store import EventStore, merge_deliveries
from footfall.plans.feature_store import FeatureStore
from footfall.queries.segments import WORKING_K
from footfall.runtime import new_shared_path
from footfall.sources.tables import read_table
from footfall.streaming.events import BotAlerts, EventIngest, LiveFeatures, LiveSessions
from footfall.streaming.feeds import StreamingJob, replay, replay_deliveries
from footfall.streaming.monitors import HourlyAudit, ModelMonitor
from footfall.streaming.scoring import LiveScores


def merge_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily batches into the event store, skipping duplicates."""
    store = EventStore(spark, new_shared_path(spark, "event_store"))
    return merge_deliveries(store, *_read_log_and_deliveries(spark, data_dir))


def refresh_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature store batch by batch, handling late-arriving events and newly detected bots."""
    store = FeatureStore(spark, new_shared_path(spark, "feature_store"))
    return store.apply_all(*_read_log_and_deliveries(spark, data_dir))


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest batches as they arrive, storing each event exactly once."""
    return _backfill(
        EventIngest, read_table(spark, data_dir, "event_batches"), replay_deliveries
    )


def stream_bot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visitors in the stream as soon as their daily event count exceeds the bot threshold."""
    return _backfill(BotAlerts, read_table(spark, data_dir, "shop_events"))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream, merging sessions when late-arriving events bridge a gap."""
    return _backfill(LiveSessions, read_table(spark, data_dir, "shop_events"))


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update visitor features from the stream, deleting visitors later identified as bots."""
    return _backfill(LiveFeatures, read_table(spark, data_dir, "shop_events"))


def stream_hourly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw stream's hourly volume, event type distribution and null counts."""
    return _backfill(HourlyAudit, read_table(spark, data_dir, "shop_events"))


def stream_score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming visitor vector a cluster and a purchase probability from the saved forest model."""
    centres = load_centres(read_table(spark, data_dir, "start_centres"))[WORKING_K]
    forest = load_tree_models(read_table(spark, data_dir, "tree_nodes"))[FOREST]
    job_factory = partial(LiveScores, centres=centres, model=forest)
    return _backfill(job_factory, read_table(spark, data_dir, "visitor_vectors"))


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running evaluation metrics for each model from a stream of predictions."""
    return _backfill(ModelMonitor, read_table(spark, data_dir, "model_scores"))


def _read_log_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shop_events"), read_table(
        spark, data_dir, "event_batches"
    )


def _backfill(
    job_factory: Callable[[SparkSession, str], StreamingJob],
    source_df: DataFrame,
    to_stream: Callable[[DataFrame, str], DataFrame] = replay,
) -> DataFrame:
    spark = source_df.sparkSession
    job = job_factory(spark, new_shared_path(spark, "stream"))
    job.start(
        to_stream(source_df, new_shared_path(spark, "landing"))
    ).awaitTermination()
    return job.read()
