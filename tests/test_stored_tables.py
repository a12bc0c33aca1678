from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from dimwright.model.customer import (
    CUSTOMER,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.operators import customers, merge
from dimwright.operators.constraints import ConstraintError
from dimwright.operators.sizing import input_bytes
from dimwright.session import temporary_settings
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.scratch import materialize, scratch_scope, get_shared_folder
from dimwright.sources.stored import PlainTable, UpsertTable
from dimwright.sources.tables import read_table
from dimwright.sources.versions import ConcurrentPublishError, VersionedFolder
from tests.plain_merge import build_dimension_row, reference_merge
from tests.support import (
    assert_rows_equal,
    make_df,
    get_executed_plan,
    read_stored_rows,
)

NOW = datetime(2026, 2, 28)


def test_failed_write_keeps_current_version_and_leaves_no_orphan_folders(
    spark, tmp_path
):
    output = VersionedFolder(spark, tmp_path)
    with output.replacing() as committed_folder:
        spark.range(3).write.parquet(committed_folder)
    with pytest.raises(ZeroDivisionError), output.replacing() as aborted_folder:
        spark.range(5).write.parquet(aborted_folder)
        raise ZeroDivisionError
    assert output.current().folders == (committed_folder,)
    assert output.unused_folders() == []


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, tmp_path):
    output = VersionedFolder(spark, tmp_path)
    folders = []
    for _ in range(2):
        with output.replacing() as folder:
            spark.range(3).write.parquet(folder)
        folders.append(folder)
    assert output.unused_folders() == folders[:1]
    assert spark.read.parquet(folders[0]).count() == 3


def test_current_returns_latest_version(spark, tmp_path):
    output = VersionedFolder(spark, tmp_path)
    for version in range(1, 20):
        output.publish(output.current(), [])
        assert output.current().number == version


def test_concurrent_publish_rejects_stale_writer(spark, tmp_path):
    output = VersionedFolder(spark, tmp_path)
    base_version = output.current()
    output.publish(base_version, ["/first"])
    with pytest.raises(ConcurrentPublishError):
        output.publish(base_version, ["/second"])
    assert output.current().folders == ("file:/first",)


@pytest.mark.parametrize(
    ("limit", "value", "most_folders"),
    [("MAX_CHANGE_FOLDERS", 2, 3), ("MIN_REWRITE_BYTES", 0, 1)],
)
def test_upsert_results_are_independent_of_compaction_strategy(
    spark, tmp_path, monkeypatch, limit, value, most_folders
):
    monkeypatch.setattr(UpsertTable, limit, value)
    batches = [
        spark.range(n, n + 3).selectExpr("id", f"{n} AS batch") for n in range(5)
    ]
    table = UpsertTable(spark, tmp_path, batches[0].schema, "id")
    expected = {}
    for batch_df in batches:
        table.upsert(batch_df)
        expected |= dict(batch_df.collect())
        assert len(table.current().folders) <= most_folders
        assert_rows_equal(table.read(), expected.items())


def test_append_compaction_preserves_rows_and_commit_markers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(PlainTable, "MAX_FOLDERS", 2)
    table = PlainTable(spark, tmp_path, spark.range(1).schema)
    for batch_id in range(4):
        table.append(
            spark.range(batch_id, batch_id + 1), **{f"mark {batch_id}": batch_id}
        )
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(4)])
    assert (len(table.current().folders), len(table.current().marks)) == (2, 4)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    """Return a bucketed dimension table with two merges applied."""
    table = DimensionTable(spark, tmp_path_factory.mktemp("dimension"), CUSTOMER)
    table.replace(read_table(spark, small_dir, DIM_CUSTOMER))
    for schema in (STAGING_CUSTOMER, SOURCE_CUSTOMER):
        table.merge(read_table(spark, small_dir, schema), NOW)
    return table


def test_merge_does_not_shuffle_bucketed_dimension(
    spark, small_dir, published, no_broadcast
):
    source_df = read_table(spark, small_dir, SOURCE_CUSTOMER)
    plan_lines = get_executed_plan(
        merge.classify_changes(published.keyed(), source_df, CUSTOMER)
    ).splitlines()
    scan_index = next(
        n for n, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    assert not any("Exchange" in line for line in plan_lines[:scan_index])
    assert merge.merge_actions(published.keyed(), source_df, CUSTOMER).isEmpty()


def test_small_source_prefilters_large_dimension(spark, small_dir, tmp_path):
    dim_rows = read_stored_rows(small_dir, DIM_CUSTOMER)
    source_rows = [
        {"customer_id": dim_rows[0]["customer_id"].swapcase()},
        {"customer_id": "new"},
    ]
    source_df = materialize(make_df(spark, SOURCE_CUSTOMER, source_rows).coalesce(1))
    table = DimensionTable(spark, tmp_path, CUSTOMER)
    table.replace(read_table(spark, small_dir, DIM_CUSTOMER))
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(input_bytes(source_df))
    }
    with temporary_settings(spark, broadcast_conf):
        assert table.candidates_for(source_df, table.current()).count() == 1
        assert [table.merge(source_df, NOW) for _ in range(2)] == [(1, 1), (0, 0)]
    assert_rows_equal(table.read(), reference_merge(dim_rows, source_rows, NOW))


def test_copied_dimension_reads_only_its_own_files(spark, published, tmp_path):
    copy = DimensionTable(
        spark, shutil.copytree(published.root, tmp_path / "copy"), CUSTOMER
    )
    assert_rows_equal(copy.read(), published.read().collect())
    files = copy.read().inputFiles() + copy.last_changes().inputFiles()
    assert all(copy.root in file for file in files)


def test_lookup_on_published_dimension_uses_predicate_pushdown(published):
    assert "EqualTo(customer_segment,Gold)" in get_executed_plan(
        customers.lookup_by_segment(published.read(), "Gold")
    )


def test_compaction_preserves_rows_and_leaves_no_catalog_tables(
    spark, small_dir, published
):
    expected = read_stored_rows(small_dir, DIM_CUSTOMER)
    for schema in (STAGING_CUSTOMER, SOURCE_CUSTOMER):
        expected = reference_merge(expected, read_stored_rows(small_dir, schema), NOW)
    pre_compaction_df = published.read()
    published.compact()
    assert len(published.current().folders) == 1
    assert_rows_equal(
        DimensionTable(spark.newSession(), published.root, CUSTOMER).read(), expected
    )
    assert_rows_equal(pre_compaction_df, expected)
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ({"customer_id": "A "}, "customer_id is 'a' in 2 rows"),
        ({"customer_key": 1}, "customer_key is '1' in 2 rows"),
        ({"is_active": None}, "is_active is null"),
    ],
)
def test_dimension_replace_rejects_constraint_violations(
    spark, tmp_path, second, complaint
):
    rows = [build_dimension_row(1, {"customer_id": "a"}, NOW)]
    rows.append(build_dimension_row(2, {"customer_id": "b"}, NOW) | second)
    table = DimensionTable(spark, tmp_path, CUSTOMER)
    with pytest.raises(ConstraintError, match=complaint):
        table.replace(make_df(spark, DIM_CUSTOMER, rows))
    assert table.read().isEmpty()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=yarn_context))
