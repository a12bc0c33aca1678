"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from dimwright.documents import queries as documents
from dimwright.documents.uploads import build_requests
from dimwright.model.customer import CUSTOMER, DIM_CUSTOMER, SOURCE_CUSTOMER
from dimwright.model.uploads import PROMPT_TEMPLATES, SQL_FILES, WORKBOOK_ROWS
from dimwright.monitoring import queries as monitoring
from dimwright.operators import queries as operators
from dimwright.operators import sizing
from dimwright.profiling import queries as profiling
from dimwright.quality import queries as quality
from dimwright.session import temporary_settings
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.tables import read_table, read_tables, table_path
from tests.support import get_executed_plan, write_tables

EXPECTED_KEYED_SHUFFLES = {
    operators.derive_customer_attributes: 0,
    operators.conform_schema: 0,
    operators.schema_violations: 0,
    operators.segment_summary: 1,
    operators.merge_classify: 2,
    operators.merge_counts: 2,
    operators.detect_changes: 2,
    operators.snapshot_diff: 2,
    operators.scd1_merge: 3,
    quality.check_nulls: 0,
    quality.check_transformations: 0,
    quality.check_data_quality: 0,
    quality.check_row_counts: 1,
    quality.check_duplicates: 1,
    profiling.approx_column_cardinality: 0,
    profiling.approx_amount_quantiles: 1,
    profiling.profile_mapping: 2,
    monitoring.run_durations: 0,
    monitoring.run_log: 1,
}


@pytest.mark.parametrize("query", EXPECTED_KEYED_SHUFFLES)
def test_query_runs_in_jvm_with_expected_shuffle_count(
    spark, small_dir, no_broadcast, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == EXPECTED_KEYED_SHUFFLES[query]
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (operators.lookup_by_segment, "EqualTo(customer_segment,Gold)"),
        (operators.lookup_by_active, "EqualTo(is_active,true)"),
        (operators.lookup_by_income, "EqualTo(income_category,High)"),
        (monitoring.failure_causes, "EqualTo(status,Failed)"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, query, pushed
):
    plan = get_executed_plan(query(spark, small_dir))
    assert pushed in plan
    assert "email" not in plan and "step_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        monitoring.run_summaries,
        monitoring.failure_streaks,
        monitoring.extract_volume_anomalies,
    ],
)
def test_log_windows_are_partitioned_by_block(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet and CSV write during the test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def test_merge_uses_single_join(
    spark, small_dir, tmp_path, no_broadcast, written_plans
):
    table = DimensionTable(spark, tmp_path, CUSTOMER)
    table.adopt(table_path(small_dir, DIM_CUSTOMER))
    assert all(
        table.merge(
            read_table(spark, small_dir, SOURCE_CUSTOMER), datetime(2026, 2, 28)
        )
    )
    assert "".join(written_plans).count("Join ") == 1


def test_keys_are_partially_deduplicated_before_shuffle(spark, small_dir):
    assert (
        get_executed_plan(operators.merge_classify(spark, small_dir)).count(
            "2, Partial"
        )
        == 2
    )


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "input_bytes", lambda df: 2**40)
    assert (
        sizing.estimate_partition_count(spark.range(1))
        == 2**40 // sizing.BYTES_PER_TASK
    )


def test_highly_compressible_text_is_not_broadcast(spark, tmp_path):
    sheet = {
        "workbook_id": 1,
        "sheet_no": 1,
        "sheet_name": "Long",
        "cells": ["x" * 200] * 20,
    }
    rows = [sheet | {"row_no": row_no} for row_no in range(100)]
    tables = {SQL_FILES: [], WORKBOOK_ROWS: rows, PROMPT_TEMPLATES: []}
    input_dfs = read_tables(spark, write_tables(tmp_path, tables), *tables)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joins = re.findall(
            r"(\w+)Join \[workbook_id", get_executed_plan(build_requests(*input_dfs))
        )
    assert joins == ["SortMerge"]


def test_document_from_tables_profiles_each_table_once(spark, small_dir, written_plans):
    documents.document_from_tables(spark, small_dir)
    assert "".join(written_plans).count("Generate posexplode") == 2
