"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dimwright.sources.filesystem import HadoopFolder

logger = logging.getLogger(__name__)

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def _get_application_folder(spark: SparkSession, parent: str) -> str:
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = HadoopFolder(
            spark, parent
        ).application_subfolder()
    return _application_folders[cache_key]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_application_folder(spark, f"file://{tempfile.gettempdir()}")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    logger.info("No output folder was given; writing to %s", folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or application ends."""
    parent = _scoped_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Required for long-running jobs."""
    with HadoopFolder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def observed(
    rows: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects metrics during the returned DataFrame's next action.

    Call this immediately before a write: Spark counts each task in a job's final stage exactly
    once, even if it is retried.
    """
    observation = Observation()
    metric_exprs = (measure.alias(name) for name, measure in measures.items())
    return rows.observe(observation, *metric_exprs), observation


def write_with_metrics(
    rows: DataFrame, folder: str, /, **measures: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new Parquet folder and return the metrics collected during the write."""
    if not measures:
        rows.write.parquet(folder)
        return {}
    rows, observation = observed(rows, measures)
    rows.write.parquet(folder)
    return observation.get


def materialize_measured(
    rows: DataFrame, reader: SparkSession | None = None, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the metrics collected during the write."""
    spark = reader or rows.sparkSession
    folder = new_scratch_folder(spark)
    metrics = write_with_metrics(rows, folder, **measures)
    return spark.read.schema(rows.schema).parquet(folder), metrics


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics. Pass ``reader`` to read the result in another session, for example to move it out
    of a streaming micro-batch session, where adaptive query execution is disabled.
    """
    return materialize_measured(rows, reader)[0]
