"""Stored tables and streaming jobs: late rows, repeated batches, and resuming after a stop."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from footfall.operators import joins
from footfall.plans.event_store import EventStore
from footfall.plans.feature_store import FeatureStore
from footfall.queries import deliveries, deliveries_sql
from footfall.schemas import EVENT_TYPES, to_ddl
from footfall.sources import batch_tables
from footfall.sources.batch_tables import BatchTable, ClusteredTable, UpsertTable
from footfall.streaming.events import BotAlerts, EventIngest, LiveFeatures, LiveSessions
from footfall.streaming.feeds import read_parquet_stream
from footfall.streaming.monitors import HourlyAudit, ModelMonitor
from tests.support import (
    DAY,
    HOUR,
    MONDAY_MS,
    assert_same_rows,
    event,
    event_frame,
    event_table,
    to_pandas,
    physical_plan,
    run_sql,
)

# For each job: the table it reads, what it should end up with, and the last table that a batch writes.
JOBS = {
    EventIngest: ("event_batches", deliveries_sql.STREAM_INGEST_EVENTS, "events/files"),
    BotAlerts: ("shop_events", deliveries_sql.STREAM_BOT_ALERTS, "alerts/files"),
    LiveSessions: ("shop_events", deliveries_sql.STREAM_SESSIONS, "sessions/files"),
    LiveFeatures: ("shop_events", deliveries_sql.STREAM_USER_FEATURES, "activity"),
    HourlyAudit: ("shop_events", deliveries_sql.STREAM_HOURLY_AUDIT, "hours"),
    ModelMonitor: ("model_scores", deliveries_sql.STREAM_MODEL_MONITOR, "figures"),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_resumes_after_stops_around_its_last_write(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    name, sql, last_table = JOBS[job]
    table = pq.read_table(f"{odd_dir}/{name}.parquet")
    (tmp_path / "landing").mkdir()
    for number, rows in enumerate(np.array_split(np.arange(len(table)), 3)):
        pq.write_table(table.take(rows), tmp_path / "landing" / f"{number}.parquet")
    schema = spark.read.parquet(f"{odd_dir}/{name}.parquet").schema
    stops = [(1, "before"), (1, "after")]
    write = BatchTable.write

    def stop_at(target, moment):
        if target.path.endswith(last_table) and moment in stops:
            stops.remove(moment)
            raise RuntimeError("stopped on purpose")

    def interrupted_write(self, batch, rows):
        stop_at(self, (batch, "before"))
        write(self, batch, rows)
        stop_at(self, (batch, "after"))

    def run():
        stream = read_parquet_stream(
            spark, str(tmp_path / "landing"), schema, files_per_batch=1
        )
        job(spark, str(tmp_path / "job")).start(stream).awaitTermination()

    monkeypatch.setattr(BatchTable, "write", interrupted_write)
    while stops:
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run()
    run()
    assert_same_rows(job(spark, str(tmp_path / "job")).read(), run_sql(sql, odd_dir))


def test_a_job_that_keeps_running_picks_up_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = LiveFeatures(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(tmp_path / "landing"), to_ddl(EVENT_TYPES)),
        every="1 second",
    )
    try:
        for visitor in (1, 2):
            # A file must appear in the landing folder all at once.
            pq.write_table(
                event_table([event(MONDAY_MS, visitor)]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(tmp_path / "landing" / f"{visitor}.parquet")
            query.processAllAvailable()
            assert job.read().count() == visitor
    finally:
        query.stop()


def test_a_late_event_merges_two_sessions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    job.process(
        event_frame(
            spark, [event(MONDAY_MS, 1), event(MONDAY_MS + HOUR, 1, "transaction")]
        ),
        0,
    )
    assert job.read().count() == 2
    job.process(
        event_frame(
            spark,
            [
                event(MONDAY_MS + HOUR // 2, 1),
                event(MONDAY_MS - 1, 1),
                event(MONDAY_MS, 1),
            ],
        ),
        1,
    )
    sessions = job.read().selectExpr(
        "unix_millis(start_time)", "unix_millis(end_time)", "events", "purchased"
    )
    assert list(map(tuple, sessions.collect())) == [
        (MONDAY_MS - 1, MONDAY_MS + HOUR, 4, 1)
    ]


def test_a_delivery_applied_again_changes_nothing(spark, tmp_path):
    delivery = event_frame(
        spark, [event(MONDAY_MS, 1), event(None, 1), event(MONDAY_MS + DAY, None)] * 2
    )
    events = EventStore(spark, str(tmp_path / "e"))
    features = FeatureStore(spark, str(tmp_path / "f"))
    for batch in (1, 1, 2):
        events.add(batch, delivery)
        features.apply(batch, delivery)
        assert events.read().count() == 3
        assert [
            (row.total_events, row.recency_days) for row in features.read().collect()
        ] == [(2, 1)]


@pytest.mark.parametrize(
    "job",
    [EventIngest, BotAlerts, LiveSessions, LiveFeatures],
    ids=lambda job: job.__name__,
)
def test_a_small_delivery_with_late_rows_skips_most_stored_files(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(batch_tables, "ROWS_PER_FILE", 50)
    history = [
        event(MONDAY_MS + (visitor + visit) % 9 * DAY, visitor)
        for visitor in range(500)
        for visit in range(3)
    ]
    delivery = [
        history[7],
        event(MONDAY_MS + 2 * DAY + 1, 100),
        event(MONDAY_MS + 20 * DAY, 9_000),
    ]
    running = job(spark, str(tmp_path))
    scan = BatchTable._scan
    lookups = []
    running.process(event_frame(spark, history), 0)

    def noted_scan(table, parts):
        if isinstance(table, ClusteredTable) and any(
            part.startswith("batch=0") for part in parts
        ):
            lookups.append((table, parts))
        return scan(table, parts)

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_scan", noted_scan)
        running.process(event_frame(spark, delivery), 1)
    assert len(lookups) == len(dict(lookups)) > 0
    for table, parts in lookups:
        assert all(part.endswith(".parquet") for part in parts) and len(parts) <= 4
        assert table.files.read([0]).count() >= 30
    name, sql, _ = JOBS[job]
    assert_same_rows(
        running.read(), run_sql(sql, **{name: event_table(history + delivery)})
    )


def test_the_feature_store_keeps_each_event_once(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    for batch in range(2):
        store.apply(
            batch,
            event_frame(
                spark,
                [event(MONDAY_MS, 1), event(MONDAY_MS + batch, 1), event(None, 1)] * 2,
            ),
        )
    assert store.events.read().count() == 3


def test_half_of_a_batch_is_not_read_and_is_written_again(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    (tmp_path / "batch=0").mkdir()
    pq.write_table(pa.table({"id": [7]}), tmp_path / "batch=0" / "left-over.parquet")
    assert table.is_new(0) and table.read().count() == 0
    table.write(0, spark.range(2))
    assert not table.is_new(0) and to_pandas(table.read(), "id").id.to_list() == [0, 1]


def test_an_overtaken_batch_is_refused(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.add(5, event_frame(spark, []))
    with pytest.raises(ValueError, match="too late"):
        store.add(4, event_frame(spark, [event(MONDAY_MS, 1)]))


def test_snapshots_bound_what_an_upsert_table_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 3)
    table, expected = (
        UpsertTable(spark, str(tmp_path), "key int, value int", ["key"]),
        {},
    )
    changes = [
        (1, False),
        (None, False),
        (2, False),
        (1, True),
        (None, False),
        (1, False),
        (3, False),
        (2, True),
    ]
    for batch, (key, deleted) in enumerate(changes):
        table.apply(
            batch,
            spark.createDataFrame(
                [(key, batch, deleted)], "key int, value int, deleted boolean"
            ),
        )
        expected = {
            k: v
            for k, v in (expected | {key: batch}).items()
            if not (deleted and k == key)
        }
        assert dict(table.read().collect()) == expected
    assert set(to_pandas(table.versions()).batch) == {6, 7}


@pytest.mark.parametrize(
    "name",
    [
        "merge_event_batches",
        "refresh_user_features",
        "stream_bot_alerts",
        "stream_sessions",
    ],
)
def test_deliveries_too_large_to_broadcast_give_the_same_tables(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", 1)
    monkeypatch.setattr(batch_tables, "MAX_CELLS", 2)
    expected = run_sql(getattr(deliveries_sql, name.upper()), odd_dir)
    assert_same_rows(getattr(deliveries, name)(spark, odd_dir), expected)


def test_narrowing_keeps_every_wanted_key_without_shuffling_the_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", 8)
    rows = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    kept = joins.bloom_filter_rows(
        rows, rows.where("key IS NULL OR key < 1000"), ["key"]
    )
    assert (
        kept.where("key IS NULL OR key < 1000").count() == 1000 and kept.count() < 3000
    )
    assert "hashpartitioning(key" not in physical_plan(kept)
