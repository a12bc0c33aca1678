from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from dimwright.model.customer import (
    CUSTOMER,
    CUSTOMER_FEED,
    CUSTOMER_LANDING,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
)
from dimwright.monitoring.runs import run_summaries
from dimwright.plans import landing, queries
from dimwright.plans.backfill import run_backfill
from dimwright.plans.configure import configure_connections
from dimwright.plans.warehouse import Warehouse
from dimwright.sources import tables
from dimwright.sources.tables import MissingColumnError, read_table, table_path
from dimwright.sources.versions import VersionedFolder
from dimwright.streaming.queries import stream_upsert_dimension
from tests.plain_merge import simulate_nightly_loads
from tests.support import assert_rows_equal, index_by_key, make_df, read_stored_rows

NOW = datetime(2026, 2, 28)
LATER = NOW + timedelta(days=400)

# Synthetic customer records.
TWO_CUSTOMERS = [
    {"customer_id": "a", "city": "Ås", "date_of_birth": date(2000, 1, 1)},
    {"customer_id": "b", "city": "Bø"},
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path, CUSTOMER)


def collect_log_entries(warehouse, *columns) -> list[tuple]:
    audit_df = warehouse.journal.audit_trail().orderBy("run_no", "entry_no")
    return [tuple(row) for row in audit_df.select(*columns).collect()]


def write_later_file_without_email(small_dir, folder, schema) -> str:
    arrow_table = pq.read_table(table_path(small_dir, schema))
    table_dir = Path(table_path(folder, schema))
    table_dir.mkdir(parents=True)
    pq.write_table(arrow_table[:50], table_dir / "first 100%.parquet")
    pq.write_table(arrow_table[50:].drop_columns("email"), table_dir / "second.parquet")
    Path(table_path(folder, DIM_CUSTOMER)).symlink_to(
        table_path(small_dir, DIM_CUSTOMER)
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "schema"),
    [
        (queries.merge_changed_rows, SOURCE_CUSTOMER),
        (queries.backfill_daily_loads, CUSTOMER_FEED),
        (stream_upsert_dimension, CUSTOMER_FEED),
        (queries.gate_landing_batches, CUSTOMER_LANDING),
        (queries.load_landing_with_quarantine, CUSTOMER_LANDING),
    ],
)
def test_missing_input_column_fails_job_before_writing(
    spark, small_dir, tmp_path, job, schema
):
    folder = write_later_file_without_email(small_dir, tmp_path / "data", schema)
    with pytest.raises(MissingColumnError, match="email"):
        job(spark, folder, output_dir=str(tmp_path / "out"))
    assert not list((tmp_path / "out").rglob("*.parquet"))


def test_distributed_footer_scan_detects_missing_column(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOOTERS_WITHOUT_A_JOB", 1)
    folder = write_later_file_without_email(small_dir, tmp_path, SOURCE_CUSTOMER)
    with pytest.raises(MissingColumnError, match="email"):
        tables.read_delivered(spark, folder, SOURCE_CUSTOMER)


def test_backfill_matches_nightly_loads(spark, data_dir):
    inputs = (
        read_stored_rows(data_dir, schema) for schema in (DIM_CUSTOMER, CUSTOMER_FEED)
    )
    assert_rows_equal(
        queries.backfill_daily_loads(spark, data_dir),
        simulate_nightly_loads(*inputs)[0],
    )


def test_resumed_backfill_matches_nightly_loads(spark, small_dir, warehouse):
    inputs = (
        read_stored_rows(small_dir, schema) for schema in (DIM_CUSTOMER, CUSTOMER_FEED)
    )
    expected, expected_counts = simulate_nightly_loads(*inputs)
    warehouse.dimension.adopt(table_path(small_dir, DIM_CUSTOMER))
    feed_df = read_table(spark, small_dir, CUSTOMER_FEED)
    daily_counts = run_backfill(warehouse, feed_df, through=date(2026, 2, 12))
    assert daily_counts | run_backfill(warehouse, feed_df) == expected_counts
    assert run_backfill(warehouse, feed_df) == {}
    assert_rows_equal(warehouse.dimension.read(), expected)
    logged_steps = [
        name
        for (name,) in collect_log_entries(warehouse, "step_name")
        if "Inserts" in name
    ]
    assert logged_steps == [
        f"{day} Inserts: {inserts}, Updates: {updates}"
        for day, (inserts, updates) in expected_counts.items()
    ]


def test_backfill_reprocesses_partially_loaded_day(spark, small_dir, warehouse):
    dimension_rows, feed = (
        read_stored_rows(small_dir, schema) for schema in (DIM_CUSTOMER, CUSTOMER_FEED)
    )
    warehouse.dimension.adopt(table_path(small_dir, DIM_CUSTOMER))

    def make_change(change_id, customer_id, day, hour, city):
        metadata = {"change_id": change_id, "sent_at": datetime(2026, 2, day, hour)}
        return (
            dict.fromkeys(CUSTOMER_FEED.names)
            | metadata
            | dict(customer_id=customer_id, city=city)
        )

    feed += [
        make_change(-5, "undone by evening", 1, 9, "Home"),
        make_change(-4, "undone by evening", 12, 9, "Away"),
        make_change(-3, "undone by evening", 12, 21, "Home"),
        make_change(-2, "new in the morning", 12, 9, "One"),
        make_change(-1, "new in the evening", 12, 21, "Two"),
    ]
    customer_id_by_key = {}
    for cutoff in (datetime(2026, 2, 12, 12), datetime(2026, 2, 12, 18), datetime.max):
        sent_rows = [row for row in feed if row["sent_at"] < cutoff]
        daily_counts = run_backfill(warehouse, make_df(spark, CUSTOMER_FEED, sent_rows))
        rows = index_by_key(warehouse.dimension.read(), "customer_key")
        assert all(
            rows[key]["customer_id"].lower().rstrip() == customer_id_by_key[key]
            for key in customer_id_by_key
        )
        customer_id_by_key = {
            key: row["customer_id"].lower().rstrip() for key, row in rows.items()
        }
    expected, expected_counts = simulate_nightly_loads(dimension_rows, feed)
    assert daily_counts == {
        day: counts
        for day, counts in expected_counts.items()
        if day >= date(2026, 2, 12)
    }
    assert set(customer_id_by_key) == {row.pop("customer_key") for row in expected}
    assert_rows_equal(warehouse.dimension.read().drop("customer_key"), expected)


def test_backfill_handles_reverted_and_late_arriving_changes(spark, warehouse):
    def make_change(change_id, day, modified_at, **values):
        timestamps = {
            "sent_at": datetime(2026, 2, day),
            "last_modified_date": modified_at,
        }
        return {"change_id": change_id, "customer_id": "a", **timestamps, **values}

    feed = [
        make_change(1, 1, None, city="One", postal_code="1"),
        make_change(2, 2, datetime(2026, 2, 2), city="Two", customer_id="A"),
        make_change(4, 3, datetime(2026, 2, 3), city="one", postal_code="3"),
        make_change(3, 5, datetime(2026, 2, 3), city="Late"),
        make_change(5, 6, datetime(2026, 2, 6), city="ONE ", postal_code="6"),
    ]
    expected, expected_counts = simulate_nightly_loads([], feed)
    assert (
        run_backfill(warehouse, make_df(spark, CUSTOMER_FEED, feed * 2))
        == expected_counts
    )
    assert_rows_equal(warehouse.dimension.read(), expected)
    assert (expected[0]["postal_code"], expected[0]["load_date"].day) == ("3", 4)


# Landing batches with synthetic data quality violations.
LANDING_ROWS = [
    {"landing_id": 1, "batch_id": 1, "customer_id": "a", "annual_income": " 29999.995"},
    {"landing_id": 2, "batch_id": 1, "customer_id": ""},
    {"landing_id": 3, "batch_id": 2, "customer_id": "b", "city": "First"},
    {"landing_id": 4, "batch_id": 2, "customer_id": "B ", "city": "Last"},
    {"landing_id": 5, "batch_id": 3, "customer_id": "a", "date_of_birth": "soon"},
    {"landing_id": 6, "batch_id": 3, "customer_id": None, "gender": "x" * 11},
]


def read_published_table(warehouse, name):
    folders = VersionedFolder(warehouse.spark, warehouse.path(name)).current().folders
    return warehouse.spark.read.parquet(*folders)


def test_stages_only_valid_batches_and_logs_every_batch(spark, warehouse, no_broadcast):
    batch_results_df = landing.stage_valid_batches(
        warehouse, make_df(spark, CUSTOMER_LANDING, LANDING_ROWS)
    )
    assert_rows_equal(
        batch_results_df,
        [
            (1, 2, 0, 0, "Success", 2),
            (2, 2, 0, 1, "Failed", 0),
            (3, 2, 2, 0, "Failed", 0),
        ],
    )
    staged_df = read_published_table(warehouse, "staged_batches").select(
        "batch_id", "annual_income"
    )
    assert_rows_equal(staged_df, [(1, 30_000), (1, None)])
    assert collect_log_entries(
        warehouse, "step_name", "rows_affected", "error_message"
    )[1:] == [
        ("Batch 1", 2, None),
        ("Batch 2", None, "0 faulty rows, 1 repeated ids"),
        ("Batch 3", None, "2 faulty rows, 0 repeated ids"),
    ]


def test_load_with_quarantine_reports_outcome_for_every_row(
    spark, warehouse, no_broadcast
):
    landing_df = make_df(spark, CUSTOMER_LANDING, LANDING_ROWS)
    outcomes_df = landing.load_with_quarantine(warehouse, landing_df, NOW)
    assert [row.outcome for row in outcomes_df.orderBy("landing_id").collect()] == [
        *["INSERT", "INSERT", "SUPERSEDED", "INSERT"],
        *["QUARANTINED"] * 2,
    ]
    assert_rows_equal(
        read_published_table(warehouse, "quarantine").select(
            "date_of_birth", "violations.violation"
        ),
        [("soon", ["bad_date"]), (None, ["null", "too_long"])],
    )
    assert_rows_equal(
        warehouse.dimension.read().select("customer_id", "city", "income_category"),
        [("", None, "Unknown"), ("a", None, "Medium"), ("B ", "Last", "Unknown")],
    )
    expected_counts = {
        "QUARANTINED": 2,
        "SUPERSEDED": 1,
        "INSERT": 3,
        "UPDATE": 0,
        "UNCHANGED": 0,
    }
    assert (
        dict(collect_log_entries(warehouse, "step_name", "rows_affected")[-5:])
        == expected_counts
    )
