"""Tests that streaming results match batch results despite restarts, duplicates and late data."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dimwright.model.control import DEFAULT_RUN_TIME, LOG_EVENTS
from dimwright.model.customer import CUSTOMER, CUSTOMER_FEED, DIM_CUSTOMER
from dimwright.model.uploads import MODEL_RESPONSES
from dimwright.monitoring.duckdb_sql import RUN_LOG
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.tables import table_path
from dimwright.streaming import duckdb_sql, queries
from dimwright.streaming.catalog import DocumentCatalog
from dimwright.streaming.feed import (
    DimensionUpserts,
    FeedToStaging,
    QualityWindows,
    SegmentChanges,
)
from dimwright.streaming.inputs import read_file_stream
from dimwright.streaming.log import LiveRunLog, OverdueSteps
from tests import plain_documents
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    index_by_key,
    read_stored_rows,
)


class StreamInputFolder:
    """File stream source folder that yields one micro-batch per file."""

    def __init__(self, spark, base_dir, schema):
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_file_stream(spark, self.folder, schema, files_per_batch=1)

    def deliver(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), self.folder / filename)


def split_with_overlap(rows):
    """Randomly order the rows and split them into two batches that share a third of the rows."""
    rows = random.Random(5).sample(rows, len(rows))
    return rows[: 2 * len(rows) // 3], rows[len(rows) // 3 :]


def run_with_publish_failure(job, source, monkeypatch, *, after_publishing):
    """Run the job with a failure injected into its next publish, so the batch replays on restart."""
    original_publish = job.table.publish

    def failing_publish(*args, **kwargs):
        if after_publishing:
            original_publish(*args, **kwargs)
        raise RuntimeError("killed by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(job.table, "publish", failing_publish)
        job.catch_up(source.stream)


@pytest.mark.parametrize(
    ("job_type", "schema", "sql", "after_publishing"),
    [
        (QualityWindows, CUSTOMER_FEED, duckdb_sql.HOURLY_QUALITY_SQL, True),
        (SegmentChanges, CUSTOMER_FEED, duckdb_sql.SEGMENT_CHANGES_SQL, False),
        (LiveRunLog, LOG_EVENTS, RUN_LOG, True),
        (OverdueSteps, LOG_EVENTS, duckdb_sql.OVERDUE_STEPS_SQL, False),
    ],
    ids=["quality", "segments", "log", "overdue"],
)
def test_job_matches_batch_result_after_crash_recovery(
    spark, small_dir, tmp_path, monkeypatch, job_type, schema, sql, after_publishing
):
    source = StreamInputFolder(spark, tmp_path, schema)
    for batch in split_with_overlap(read_stored_rows(small_dir, schema)):
        source.deliver(batch)
    run_with_publish_failure(
        job_type(spark, tmp_path / "job"),
        source,
        monkeypatch,
        after_publishing=after_publishing,
    )
    assert_matches_sql(
        job_type(spark, tmp_path / "job").catch_up(source.stream), small_dir, sql
    )


def test_staging_deduplicates_messages_across_restarts(spark, small_dir, tmp_path):
    source = StreamInputFolder(spark, tmp_path, CUSTOMER_FEED)
    for batch in split_with_overlap(read_stored_rows(small_dir, CUSTOMER_FEED)):
        source.deliver(batch)
        staged_df = FeedToStaging(spark, tmp_path / "job").catch_up(source.stream)
    assert_matches_sql(staged_df, small_dir, duckdb_sql.STAGED_FEED_SQL)


def test_upserts_preserve_surrogate_keys_and_keep_latest_version(
    spark, small_dir, tmp_path, monkeypatch
):
    table = DimensionTable(spark, tmp_path / "dimension", CUSTOMER)
    table.adopt(table_path(small_dir, DIM_CUSTOMER))
    job = DimensionUpserts(table, tmp_path / "job", clock=lambda: DEFAULT_RUN_TIME)
    source = StreamInputFolder(spark, tmp_path, CUSTOMER_FEED)
    for batch in split_with_overlap(read_stored_rows(small_dir, CUSTOMER_FEED)):
        source.deliver(batch)

    def get_key_pairs():
        rows_by_key = index_by_key(table.read(), "customer_key")
        return {(key, row["customer_id"]) for key, row in rows_by_key.items()}

    initial_keys = get_key_pairs()
    run_with_publish_failure(job, source, monkeypatch, after_publishing=True)
    keys_after_crash = get_key_pairs()
    job.catch_up(source.stream)
    assert initial_keys < keys_after_crash <= get_key_pairs()
    assert min(get_key_pairs() - initial_keys) > max(initial_keys)
    result_df = table.keyed().withColumnRenamed("match_key", "loose_id")
    assert_matches_sql(
        result_df, small_dir, duckdb_sql.UPSERTED_ATTRIBUTES_SQL, whole=False
    )


def test_second_stream_into_dimension_is_not_treated_as_replay(spark, tmp_path):
    table = DimensionTable(spark, tmp_path / "dimension", CUSTOMER)
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        source = StreamInputFolder(spark, tmp_path / name, CUSTOMER_FEED)
        source.deliver([{"change_id": 1, "customer_id": name}])
        DimensionUpserts(table, tmp_path / name / "job").catch_up(source.stream)
    assert_rows_equal(
        table.read().select("customer_key", "customer_id"),
        [(1, "first"), (2, "second")],
    )


def test_upserts_ignore_duplicate_and_stale_versions(spark, tmp_path):
    table = DimensionTable(spark, tmp_path / "dimension", CUSTOMER)
    source = StreamInputFolder(spark, tmp_path, CUSTOMER_FEED)
    job = DimensionUpserts(table, tmp_path / "job")
    latest_change = {"change_id": 2, "customer_id": "a", "city": "New"}
    source.deliver([latest_change])
    expected = job.catch_up(source.stream).collect()
    source.deliver([latest_change, {"change_id": 1, "customer_id": "A", "city": "Old"}])
    assert_rows_equal(job.catch_up(source.stream), expected)


def test_late_arriving_close_event_retracts_alert_if_step_met_deadline(spark, tmp_path):
    def make_event(log_id, seq, minutes):
        event_time = DEFAULT_RUN_TIME + timedelta(minutes=minutes)
        status = "Started" if seq == 1 else "Success"
        return {
            "log_id": log_id,
            "seq": seq,
            "status": status,
            "event_time": event_time,
        }

    source = StreamInputFolder(spark, tmp_path, LOG_EVENTS)
    job = OverdueSteps(spark, tmp_path / "job")
    source.deliver(
        [
            make_event(1, 1, 0),
            make_event(2, 1, 0),
            make_event(3, 1, 1),
            make_event(4, 2, 11),
        ]
    )
    alerts_df = job.catch_up(source.stream).select("log_id", "alert")
    assert_rows_equal(alerts_df, [(1, "never_closed"), (2, "never_closed")])
    source.deliver([make_event(1, 2, 10), make_event(2, 2, 12)])
    alerts_df = job.catch_up(source.stream).select("log_id", "alert")
    assert_rows_equal(alerts_df, [(2, "slow"), (3, "never_closed")])
    last_written_df = spark.read.parquet(job.table.current().folders[-1])
    assert_rows_equal(last_written_df.select("log_id"), [(1,), (2,)])


def test_catalog_records_counts_and_rejects_exactly_once(
    spark, data_dir, tmp_path, monkeypatch
):
    responses = read_stored_rows(data_dir, MODEL_RESPONSES)
    source = StreamInputFolder(spark, tmp_path, MODEL_RESPONSES)
    job = DocumentCatalog(spark, tmp_path / "job")
    for batch in split_with_overlap(responses):
        source.deliver(batch)
    run_with_publish_failure(job, source, monkeypatch, after_publishing=False)
    expected = list(plain_documents.document_catalog(responses))
    assert_rows_equal(job.catch_up(source.stream), expected)
    assert len(index_by_key(job.rejects.read(), "response_id")) == sum(
        entry[2] for entry in expected
    )


def test_catalog_from_replayed_table_matches_reference(spark, small_dir):
    expected = plain_documents.document_catalog(
        read_stored_rows(small_dir, MODEL_RESPONSES)
    )
    assert_rows_equal(queries.stream_document_catalog(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("query", "schema", "sql", "batches"),
    [
        (queries.stream_feed_to_staging, CUSTOMER_FEED, duckdb_sql.STAGED_FEED_SQL, 3),
        (queries.stream_feed_to_staging, CUSTOMER_FEED, duckdb_sql.STAGED_FEED_SQL, 0),
        (
            queries.stream_upsert_dimension,
            CUSTOMER_FEED,
            duckdb_sql.UPSERTED_ATTRIBUTES_SQL,
            1,
        ),
        (
            queries.stream_quality_windows,
            CUSTOMER_FEED,
            duckdb_sql.HOURLY_QUALITY_SQL,
            1,
        ),
        (
            queries.stream_segment_changes,
            CUSTOMER_FEED,
            duckdb_sql.SEGMENT_CHANGES_SQL,
            1,
        ),
        (queries.stream_run_log, LOG_EVENTS, RUN_LOG, 1),
        (queries.stream_overdue_steps, LOG_EVENTS, duckdb_sql.OVERDUE_STEPS_SQL, 1),
        (queries.stream_document_catalog, MODEL_RESPONSES, None, 1),
    ],
    ids=[
        "staging",
        "in place",
        "upserts",
        "quality",
        "segments",
        "log",
        "overdue",
        "catalog",
    ],
)
def test_rerun_ingests_newly_added_file(
    spark, small_dir, tmp_path, query, schema, sql, batches
):
    rows = read_stored_rows(small_dir, schema)
    table_dir = Path(table_path(tmp_path, schema))
    table_dir.mkdir()
    Path(table_path(tmp_path, DIM_CUSTOMER)).symlink_to(
        table_path(small_dir, DIM_CUSTOMER)
    )
    options = {
        "output_dir": str(tmp_path / "job"),
        "batches": batches,
        "state_partitions": 2,
    }
    for file_index, batch in enumerate(split_with_overlap(rows)):
        pq.write_table(
            make_arrow_table(schema, batch), table_dir / f"{file_index}.parquet"
        )
        result_df = query(spark, str(tmp_path), **options)
    if sql is None:
        assert_rows_equal(result_df, plain_documents.document_catalog(rows))
    else:
        assert_matches_sql(result_df, small_dir, sql, whole=False)
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) > batches
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]"))) == 2
