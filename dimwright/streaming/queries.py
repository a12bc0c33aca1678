"""Entry points that replay a stored table through a streaming job and return the result.

Each job stores its state and output in ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Rerunning with the same folder resumes from the checkpoint and processes
newly added files. To run a job continuously, use its class directly with your own stream.

``batches`` is passed to ``replay_table``; use 0 to avoid copying a large table.
``state_partitions`` cannot change after the first run, so size it for the expected future input.
By default it is estimated from the current input size.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.model.control import DEFAULT_RUN_TIME
from dimwright.model.customer import CUSTOMER, DIM_CUSTOMER
from dimwright.operators.sizing import estimate_partition_count
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.scratch import resolve_output_folder, new_scratch_folder
from dimwright.sources.tables import read_table, table_path
from dimwright.streaming.catalog import DocumentCatalog
from dimwright.streaming.feed import (
    DimensionUpserts,
    FeedToStaging,
    QualityWindows,
    SegmentChanges,
)
from dimwright.streaming.inputs import replay_table
from dimwright.streaming.job import StreamingJob
from dimwright.streaming.log import LiveRunLog, OverdueSteps


def _replay(
    job_factory: Callable[[SparkSession, str], StreamingJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    batches: int,
    state_partitions: int,
) -> DataFrame:
    job = job_factory(spark, resolve_output_folder(spark, output_dir, "stream"))
    staging_dir = (
        new_scratch_folder(spark) if output_dir is None else f"{job.root}/input"
    )
    stream = replay_table(spark, data_dir, job.INPUT, staging_dir, batches)
    partitions = state_partitions or estimate_partition_count(
        read_table(spark, data_dir, job.INPUT)
    )
    return job.catch_up(stream, partitions)


def stream_upsert_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Upsert each customer's latest version from the change feed and return the dimension."""

    def create_job(spark: SparkSession, root: str) -> DimensionUpserts:
        table = DimensionTable(spark, f"{root}/{DIM_CUSTOMER.name}", CUSTOMER)
        if not table.current().number:
            table.adopt(table_path(data_dir, DIM_CUSTOMER))
        return DimensionUpserts(table, root, clock=lambda: run_time)

    dimension_df = _replay(
        create_job, spark, data_dir, output_dir, batches, state_partitions
    )
    return dimension_df.select(CUSTOMER.match_key().alias("loose_id"), "*")


def stream_feed_to_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Load the change feed into staging, writing each message exactly once."""
    return _replay(
        FeedToStaging, spark, data_dir, output_dir, batches, state_partitions
    )


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Count the feed's late rows, invalid statuses, negative amounts and missing emails by hour."""
    return _replay(
        QualityWindows, spark, data_dir, output_dir, batches, state_partitions
    )


def stream_segment_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Return customers whose latest segment in the change feed differs from their first."""
    return _replay(
        SegmentChanges, spark, data_dir, output_dir, batches, state_partitions
    )


def stream_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Build the execution log from the stream of start and end events."""
    return _replay(LiveRunLog, spark, data_dir, output_dir, batches, state_partitions)


def stream_overdue_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Return steps that did not end within ten minutes of starting."""
    return _replay(OverdueSteps, spark, data_dir, output_dir, batches, state_partitions)


def stream_document_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Return each procedure's latest document from the stream of model responses."""
    return _replay(
        DocumentCatalog, spark, data_dir, output_dir, batches, state_partitions
    )
