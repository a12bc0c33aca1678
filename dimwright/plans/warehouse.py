"""Access to the persisted tables of a single dimension."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dimwright.model.control import CONNECTION_CONFIG
from dimwright.model.dimension import DimensionSpec
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.journal import JobLog
from dimwright.sources.stored import ValidatedTable


class Warehouse:
    """A dimension with its staging table, connection config and job log under one root directory.

    The tables start out empty with their declared schemas. This object is stateless: any
    application that reopens the same directory resumes where the last load stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: DimensionSpec,
        *,
        job_id: int = 1,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.spec = spec
        self.staging = ValidatedTable(
            spark, self.path(spec.staging.name), spec.staging, spec.case_sensitive
        )
        self.dimension = DimensionTable(
            spark, self.path(spec.target.name), spec, buckets
        )
        self.connections = ValidatedTable(
            spark, self.path(CONNECTION_CONFIG.name), CONNECTION_CONFIG
        )
        self.journal = JobLog(spark, self.path(f"{spec.target.name}_log"), job_id)

    def path(self, name: str) -> str:
        """Return the directory of the named table in this warehouse."""
        return f"{self.root}/{name}"
