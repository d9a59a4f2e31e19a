"""Streaming metrics, aggregated in Spark's state store and published as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.calendar import hour_start
from footfall.functions.funnel import (
    CART,
    TRANSACTION,
    VIEW,
    count_events,
    funnel_stage,
)
from footfall.functions.numeric import ratio_or_zero
from footfall.operators.metrics import outcome_totals
from footfall.sources.batch_tables import UpsertTable
from footfall.streaming.feeds import StreamingJob, upsert_into

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class HourlyAudit(StreamingJob):
    """Tracks volume, funnel stage counts and null counts of the raw stream per UTC hour of event time.

    All rows are counted, including duplicates and bots. State is one row per hour, so no watermark is needed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = """hour_start timestamp, events bigint, views bigint, carts bigint, transactions bigint,
            others bigint, null_visitors bigint, null_items bigint, purchase_pct double"""
        self.hours = UpsertTable(spark, f"{folder}/hours", schema, ["hour_start"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hourly_df = stream_df.groupBy(hour_start().alias("hour_start")).agg(
            F.expr("count(*) AS events"),
            count_events(VIEW).alias("views"),
            count_events(CART).alias("carts"),
            count_events(TRANSACTION).alias("transactions"),
            F.count_if(funnel_stage().isNull()).alias("others"),
            F.expr("count_if(visitorid IS NULL) AS null_visitors"),
            F.expr("count_if(itemid IS NULL) AS null_items"),
        )
        stream_writer = hourly_df.selectExpr(
            "*", "100D * transactions / events AS purchase_pct"
        ).writeStream
        return stream_writer.outputMode("update").foreachBatch(upsert_into(self.hours))

    def read(self) -> DataFrame:
        return self.hours.read()


class ModelMonitor(StreamingJob):
    """Tracks each model's confusion matrix, F1 and Brier score over a stream of predictions.

    Predictions are deduplicated without a watermark, so the state holds one key per (model, row_id).
    Unless the session configures a state store provider, RocksDB is used to keep those keys off-heap.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = """model string, unusable bigint, tp bigint, fp bigint, fn bigint, tn bigint,
            f1 double, brier double"""
        self.figures = UpsertTable(spark, f"{folder}/figures", schema, ["model"])

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        conf = stream_df.sparkSession.conf
        if conf.get(_STATE_STORE, None):
            return super().start(stream_df, every)
        # A query copies the session config when it starts, so other queries are not affected.
        conf.set(_STATE_STORE, _ROCKSDB)
        try:
            return super().start(stream_df, every)
        finally:
            conf.unset(_STATE_STORE)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        metrics_df = (
            stream_df.dropDuplicates(["model", "row_id"])
            .groupBy("model")
            .agg(
                F.expr("count_if(label IS NULL OR prob IS NULL) AS unusable"),
                *outcome_totals(),
            )
            .withColumn("f1", ratio_or_zero("2 * tp", "2 * tp + fp + fn"))
        )
        return metrics_df.writeStream.outputMode("update").foreachBatch(
            upsert_into(self.figures)
        )

    def read(self) -> DataFrame:
        return self.figures.read()
