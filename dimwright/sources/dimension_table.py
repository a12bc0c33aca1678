"""Versioned storage for dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.types import StructField, StructType

from dimwright.model.dimension import ComparisonMode, DimensionSpec
from dimwright.model.schema import TEXT
from dimwright.operators import merge
from dimwright.operators.constraints import require_valid_keys
from dimwright.operators.merge import ACTION, MATCH_KEY, MergeCounts
from dimwright.operators.sizing import (
    get_broadcast_threshold,
    input_bytes,
    estimate_partition_count,
)
from dimwright.session import run_concurrently
from dimwright.sources.buckets import read_bucketed, write_bucketed
from dimwright.sources.scratch import observed, scratch_scope, write_with_metrics
from dimwright.sources.stored import UpsertTable
from dimwright.sources.tables import (
    create_empty_df,
    require_declared_names,
    select_schema_columns,
)
from dimwright.sources.versions import Version

_BUCKET_KEY = "bucket_key"


class DimensionTable(UpsertTable):
    """A dimension table whose loads are published atomically.

    Full snapshots are bucketed by the match key, so a merge shuffles the incoming rows but not the
    stored ones. Files are sorted by the lookup columns to enable data skipping. A merge writes
    only the changed rows. Unless ``buckets`` is set, each snapshot's bucket count is estimated
    from its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: DimensionSpec,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, spec.target.struct, MATCH_KEY)
        self.spec = spec
        self._buckets = buckets

    def current(self) -> Version:
        version = super().current()
        marks = {
            "case_sensitive": self.spec.case_sensitive,
            "highest_key": 0,
            **version.marks,
        }
        if marks["case_sensitive"] != self.spec.case_sensitive:
            raise ValueError(
                "A stored dimension cannot change whether case counts in its keys"
            )
        return Version(version.number, version.folders, marks)

    def read(self, version: Version | None = None) -> DataFrame:
        return self.keyed(version).drop(MATCH_KEY)

    def keyed(self, version: Version | None = None) -> DataFrame:
        """Return the rows with their match key. Joins on this key benefit from bucketing."""
        return self._assemble(version or self.current())

    def candidates_for(self, source: DataFrame, version: Version) -> DataFrame:
        """Return the dimension rows to join with ``source``, including their match key.

        An outer join cannot broadcast its preserved side. If only the source is small enough to
        broadcast, its keys pre-filter the dimension through a broadcast semi join.
        """
        dimension_df = self.keyed(version)
        if (
            not input_bytes(source)
            <= get_broadcast_threshold(self.spark)
            < input_bytes(dimension_df)
        ):
            return dimension_df
        source_keys_df = merge.with_match_key(source, self.spec).select(MATCH_KEY)
        return dimension_df.join(broadcast(source_keys_df), MATCH_KEY, "left_semi")

    def highest_key(self, version: Version) -> int:
        """Return the highest surrogate key ever assigned. Keys are never reused."""
        return version.marks["highest_key"]

    def adopt(self, path: str) -> None:
        """Validate the keys of existing Parquet data and register it in place as the dimension.

        The data must not be modified until a bucketed snapshot replaces it, which happens once
        enough changes accumulate or when ``compact`` is called.
        """
        before, df = self.current(), self._scan([path])
        require_declared_names(df, self.spec.target)
        highest_key = self._checked_highest_key(df, before)
        self.publish(before, [path], buckets=None, highest_key=highest_key)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the dimension with ``rows``, or raise ``ConstraintError`` on invalid keys."""
        before = self.current()
        rows = select_schema_columns(rows, self.spec.target)
        highest_key = self._checked_highest_key(rows, before)
        with self.draft() as folder:
            num_buckets = self._write_full_copy(rows, folder)["buckets"]
        self.publish(before, [folder], buckets=num_buckets, highest_key=highest_key)

    def merge(
        self,
        source: DataFrame,
        run_time: datetime,
        comparison: ComparisonMode | None = None,
        **marks: Any,
    ) -> MergeCounts:
        """Merge ``source`` into the dimension and publish it with ``marks`` as version metadata."""
        spec = self.spec.comparing(comparison or self.spec.comparison)
        before = self.current()
        key_offset = self.highest_key(before)
        with scratch_scope(self.spark):
            if before.folders:
                target_df = self.candidates_for(source, before)
                changes_df = merge.changed_rows(
                    target_df, source, spec, run_time, key_offset
                )
            else:
                changes_df = merge.initial_load_rows(source, spec, run_time, key_offset)
            return self.apply(changes_df, before, **marks)

    def apply(
        self, changes_df: DataFrame, before: Version, **marks: Any
    ) -> MergeCounts:
        """Apply inserts and updates on top of version ``before`` and publish the result.

        ``changes_df`` has the dimension's columns plus the action column. Surrogate keys of
        inserted rows must continue from ``highest_key`` without gaps.
        """
        with self.draft() as folder:
            if before.folders:
                metrics = write_with_metrics(
                    changes_df, folder, **merge.action_counts()
                )
            else:
                metrics = self._write_full_copy(
                    changes_df, folder, **merge.action_counts()
                )
                marks["buckets"] = metrics["buckets"]
        counts = MergeCounts(metrics["inserts"], metrics["updates"])
        changes_folder = folder if counts.total else None
        marks["highest_key"] = self.highest_key(before) + counts.inserts
        marks["last_changes"] = changes_folder and self.name_of(changes_folder)
        self._publish_changes(before, changes_folder, **marks)
        return counts

    def last_changes(self) -> DataFrame:
        """Return the rows inserted or updated by the latest merge, with their action."""
        struct = StructType([StructField(ACTION, TEXT), *self.struct])
        if folder_name := self.current().marks.get("last_changes"):
            return self.spark.read.schema(struct).parquet(self.path_of(folder_name))
        return create_empty_df(self.spark, struct)

    def with_outcomes(self, source: DataFrame, before: Version) -> DataFrame:
        """Add the merge action and previous ``stored_key`` to rows just merged into ``before``."""
        stored_keys_df = self.candidates_for(source, before).selectExpr(
            MATCH_KEY, f"{self.spec.surrogate_key} AS stored_key"
        )
        actions_df = merge.with_match_key(self.last_changes(), self.spec).select(
            MATCH_KEY, ACTION
        )
        return (
            merge.with_match_key(source, self.spec)
            .join(stored_keys_df, MATCH_KEY, "left")
            .join(actions_df, MATCH_KEY, "left")
            .fillna({ACTION: merge.UNCHANGED})
        )

    def _checked_highest_key(self, rows: DataFrame, before: Version) -> int:
        """Validate the keys of externally supplied rows and return the new ``highest_key``."""
        spec = self.spec
        _, highest_key = run_concurrently(
            self.spark,
            [
                lambda: require_valid_keys(rows, spec.target, spec.case_sensitive),
                lambda: merge.highest_key(rows, spec),
            ],
        )
        return (
            max(highest_key, self.highest_key(before)) if before.number else highest_key
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return merge.with_match_key(super()._scan(folders), self.spec)

    def _full_copy(self, version: Version) -> DataFrame:
        num_buckets = version.marks.get("buckets")
        if not (num_buckets and version.folders):
            return super()._full_copy(version)
        target = self.spec.target
        struct = target.struct.add(
            _BUCKET_KEY, target[self.spec.business_key].data_type
        )
        df = read_bucketed(
            self.spark, version.folders[0], struct, _BUCKET_KEY, num_buckets
        )
        return df.withColumnRenamed(_BUCKET_KEY, MATCH_KEY)

    def _changes(self, version: Version) -> DataFrame:
        # Co-partition the changes with the snapshot so that joining their union needs no shuffle.
        changes_df = super()._changes(version)
        num_buckets = version.marks.get("buckets")
        return (
            changes_df.repartition(num_buckets, MATCH_KEY)
            if num_buckets
            else changes_df
        )

    def _rewritten(self, version: Version) -> Version:
        with self.draft() as folder:
            num_buckets = self._write_full_copy(self._assemble(version), folder)[
                "buckets"
            ]
        return Version(
            version.number, (folder,), {**version.marks, "buckets": num_buckets}
        )

    def _write_full_copy(
        self, rows: DataFrame, folder: str, **measures: Column
    ) -> dict[str, Any]:
        """Write a bucketed, sorted snapshot; return its metrics and the ``buckets`` count."""
        num_buckets = self._buckets or estimate_partition_count(rows)
        partitioned_df, observation = observed(
            merge.with_match_key(rows, self.spec)
            .repartition(num_buckets, MATCH_KEY)
            .withColumnRenamed(MATCH_KEY, _BUCKET_KEY),
            {"rows": count("*"), **measures},
        )
        write_bucketed(
            partitioned_df, folder, _BUCKET_KEY, num_buckets, self.spec.lookup_columns
        )
        return {**observation.get, "buckets": num_buckets}
