"""Versioned Parquet tables with atomic overwrite, append and upsert operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from dimwright.model.schema import TableSchema
from dimwright.operators.constraints import (
    require_valid_keys,
    require_valid_rows,
    violation_metrics,
)
from dimwright.operators.latest import get_latest_rows
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import write_with_metrics
from dimwright.sources.tables import (
    create_empty_df,
    require_declared_names,
    select_schema_columns,
)
from dimwright.sources.versions import Version, VersionedFolder


class StoredTable(VersionedFolder):
    """A table made up of the Parquet folders listed in its current version."""

    def __init__(self, spark: SparkSession, root: str, struct: StructType) -> None:
        super().__init__(spark, root)
        self.struct = struct

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect the result."""
        return self._scan((version or self.current()).folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.struct)
        return self.spark.read.schema(self.struct).parquet(*folders)


class PlainTable(StoredTable):
    """A table without keys or constraints."""

    MAX_FOLDERS = 1000
    """At this many folders, an append first compacts them into one to keep file listing fast."""

    def replace(self, rows: DataFrame, **marks: Any) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._write(rows, self.current(), (), marks)

    def append(self, rows: DataFrame, **marks: Any) -> int:
        """Append ``rows`` to the table and return the number of rows written."""
        if len(self.current().folders) >= self.MAX_FOLDERS:
            self.replace(self.read())
        before = self.current()
        return self._write(rows, before, before.folders, marks)

    def _write(
        self,
        rows: DataFrame,
        before: Version,
        retained_folders: Sequence[str],
        marks: dict,
    ) -> int:
        with self.draft() as folder:
            row_count = write_with_metrics(rows, folder, rows=count("*"))["rows"]
        self.publish(
            before,
            [*retained_folders, folder] if row_count else retained_folders,
            **marks,
        )
        return row_count


class ValidatedTable(StoredTable):
    """An overwrite-only table that enforces its schema constraints."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: TableSchema,
        case_sensitive: bool = False,
    ) -> None:
        super().__init__(spark, root, schema.struct)
        self.schema = schema
        self._case_sensitive = case_sensitive

    def adopt(self, path: str) -> None:
        """Validate the keys of existing Parquet data and register it in place as the table."""
        df = self._scan([path])
        require_declared_names(df, self.schema)
        require_valid_keys(df, self.schema, self._case_sensitive)
        self.publish(self.current(), [path])

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table and return the number of rows written, or raise ``ConstraintError``.

        The input is read only once, which matters when it comes from a remote database: values are
        validated during the write, and keys are validated on the written data.
        """
        before = self.current()
        measures = {"rows": count("*"), **violation_metrics(self.schema)}
        with self.draft() as folder:
            metrics = write_with_metrics(
                select_schema_columns(rows, self.schema), folder, **measures
            )
            require_valid_rows(self.schema, metrics)
            require_valid_keys(self._scan([folder]), self.schema, self._case_sensitive)
        self.publish(before, [folder])
        return metrics["rows"]


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per key, whose write cost scales with the rows changed.

    The first folder of a version is a full snapshot. Each later folder is the delta from one
    upsert and supersedes earlier rows with the same key. Deltas are compacted to keep reads fast.
    """

    MAX_CHANGE_FOLDERS = 8
    """Maximum number of delta folders before they are compacted into one."""
    REWRITE_SHARE = 0.25
    """The snapshot is rewritten once the deltas exceed this fraction of its size in bytes."""
    MIN_REWRITE_BYTES = 256 * 2**20
    """Total size the deltas must exceed before they can trigger a snapshot rewrite."""

    def __init__(
        self, spark: SparkSession, root: str, struct: StructType, key: str
    ) -> None:
        super().__init__(spark, root, struct)
        self.key = key

    def read(self, version: Version | None = None) -> DataFrame:
        return self._assemble(version or self.current())

    def upsert(self, rows: DataFrame, **marks: Any) -> None:
        """Insert or update rows by key. ``rows`` must not contain duplicate keys."""
        before = self.current()
        with self.draft() as folder:
            row_count = write_with_metrics(rows, folder, rows=count("*"))["rows"]
        self._publish_changes(before, folder if row_count else None, **marks)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot and publish it."""
        before = self.current()
        compacted_version = self._rewritten(before)
        self.publish(before, compacted_version.folders, **compacted_version.marks)

    def _publish_changes(
        self, before: Version, folder: str | None, **marks: Any
    ) -> None:
        version = before
        if folder is not None:
            version = self._folded(
                Version(before.number, (*before.folders, folder), before.marks)
            )
        self.publish(before, version.folders, **{**version.marks, **marks})

    def _folded(self, version: Version) -> Version:
        snapshot_folder, *delta_folders = version.folders
        delta_bytes = sum(
            HadoopFolder(self.spark, folder).size() for folder in delta_folders
        )
        if (
            delta_bytes > self.MIN_REWRITE_BYTES
            and delta_bytes
            > self.REWRITE_SHARE * HadoopFolder(self.spark, snapshot_folder).size()
        ):
            return self._rewritten(version)
        if len(delta_folders) <= self.MAX_CHANGE_FOLDERS:
            return version
        with self.draft() as folder:
            self._changes(version).write.parquet(folder)
        return Version(version.number, (snapshot_folder, folder), version.marks)

    def _rewritten(self, version: Version) -> Version:
        with self.draft() as folder:
            self._assemble(version).write.parquet(folder)
        return Version(version.number, (folder,), version.marks)

    def _assemble(self, version: Version) -> DataFrame:
        snapshot_df = self._full_copy(version)
        if len(version.folders) < 2:
            return snapshot_df
        changed_keys_df = self._scan(version.folders[1:]).select(self.key)
        unchanged_df = snapshot_df.join(changed_keys_df, self.key, "left_anti")
        return unchanged_df.selectExpr(*snapshot_df.columns).unionByName(
            self._changes(version)
        )

    def _full_copy(self, version: Version) -> DataFrame:
        return self._scan(version.folders[:1])

    def _changes(self, version: Version) -> DataFrame:
        """Return the latest row for each key across the delta folders."""
        delta_dfs = [self._scan([folder]) for folder in version.folders[1:]]
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        indexed_dfs = (
            df.withColumn("_nth", lit(index)) for index, df in enumerate(delta_dfs)
        )
        return get_latest_rows(
            reduce(DataFrame.union, indexed_dfs), [self.key], ["_nth"]
        ).drop("_nth")
