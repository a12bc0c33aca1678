"""Query entry points that run the models on a directory of Parquet tables.

Model reports are logged and published as ``report.json`` in ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.learning.durations import fit_extract_duration
from dimwright.learning.income import suggest_income_category
from dimwright.learning.segments import learn_segments
from dimwright.model.control import DEFAULT_RUN_TIME, EXECUTION_LOG
from dimwright.model.customer import DIM_CUSTOMER, SOURCE_CUSTOMER
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import resolve_output_folder
from dimwright.sources.tables import read_table
from dimwright.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def _write_report(
    spark: SparkSession, output_dir: str | None, label: str, report: object
) -> None:
    logger.info("%s: %s", label, report)
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, label)
    ).replacing() as folder:
        HadoopFolder(spark, folder).create_text("report.json", json.dumps(report))


def learn_income_category(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict income categories for unlabelled and held-out customers, and report accuracy."""
    result = suggest_income_category(
        read_table(spark, data_dir, SOURCE_CUSTOMER), run_time
    )
    accuracy = {"test": result.test_accuracy, "baseline": result.baseline_accuracy}
    _write_report(spark, output_dir, "income-accuracy", accuracy)
    return result.predictions


def learn_customer_segments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit four customer segments on income, purchases and age, and report their sizes and means."""
    result = learn_segments(read_table(spark, data_dir, DIM_CUSTOMER))
    clusters = {
        number: cluster._asdict() for number, cluster in enumerate(result.clusters, 1)
    }
    _write_report(spark, output_dir, "segments", clusters)
    return result.assignments


def learn_extract_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of extract duration on row count for each connection."""
    return fit_extract_duration(read_table(spark, data_dir, EXECUTION_LOG))
