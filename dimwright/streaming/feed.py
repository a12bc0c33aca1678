"""Streaming jobs for the change feed, whose records may be late, out of order or duplicated."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dimwright.functions.sql import literal
from dimwright.model.customer import CUSTOMER, CUSTOMER_FEED, PURCHASE_BANDS
from dimwright.model.dimension import ComparisonMode
from dimwright.model.schema import AMOUNT, BIGINT, FLAG, TEXT, TIME
from dimwright.operators.merge import MATCH_KEY
from dimwright.quality.customer_rules import NEGATIVE_AMOUNT, INVALID_STATUS
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.journal import utc_now
from dimwright.sources.scratch import materialize
from dimwright.sources.stored import UpsertTable
from dimwright.streaming.job import BatchId, StreamingJob, TableJob

LATENESS_THRESHOLD = timedelta(hours=1)
IS_LATE = (
    f"coalesce(sent_at > last_modified_date + {literal(LATENESS_THRESHOLD)}, false)"
)

_HOURLY_COUNTS = {
    "change_count": "true",
    "late_changes": IS_LATE,
    "bad_status": INVALID_STATUS,
    "negative_amounts": NEGATIVE_AMOUNT,
    "missing_emails": "coalesce(trim(email), '') = ''",
}


class FeedToStaging(StreamingJob):
    """Deduplicates messages into an append-only staging table, flagging those sent late."""

    INPUT = CUSTOMER_FEED

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        messages_df = stream.dropDuplicates(["change_id"]).withColumn(
            "is_late", expr(IS_LATE)
        )
        return messages_df.writeStream.format("parquet").option(
            "path", f"{self.root}/staging"
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(CUSTOMER_FEED.struct.add("is_late", FLAG))
        return reader.parquet(f"{self.root}/staging")


class DimensionUpserts(TableJob):
    """Upserts the latest version of each key into a dimension table.

    The state store tracks the latest version of each key and the batch it first appeared in.
    Stale or duplicate versions therefore never reach the table, and each batch publishes only the
    rows for which it has a newer version.
    """

    INPUT = CUSTOMER_FEED

    def __init__(
        self, table: DimensionTable, root: str, clock: Callable[[], datetime] = utc_now
    ) -> None:
        super().__init__(table.spark, root)
        self.table = table
        self._clock = clock

    def _changes(self, stream: DataFrame) -> DataFrame:
        spec = self.table.spec
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        negated_batch_time = "-unix_micros(current_timestamp())"
        row_expr = f"struct(earliness, {', '.join([spec.business_key, *spec.copied])})"
        latest = f"max_by({row_expr}, struct({spec.modified_stamp}, change_id, earliness)) AS latest"
        return (
            stream.withColumn("earliness", expr(negated_batch_time))
            .groupBy(spec.match_key().alias(MATCH_KEY))
            .agg(expr(latest))
            .filter(f"latest.earliness = {negated_batch_time}")
            .select(MATCH_KEY, "latest.*")
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = materialize(batch_df, self.spark)
        self.table.merge(
            updates_df, self._clock(), ComparisonMode.OVERWRITE, **batch_id.mark
        )


class QualityWindows(TableJob):
    """Counts late changes and data quality issues in hourly windows of modification time."""

    INPUT = CUSTOMER_FEED.only(
        "change_id",
        "sent_at",
        "email",
        "annual_income",
        "total_purchase_amount",
        "account_status",
        "last_modified_date",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = StructType().add("hour_start", TIME)
        for name in _HOURLY_COUNTS:
            schema.add(name, BIGINT)
        self.table = UpsertTable(spark, f"{self.root}/hours", schema, "hour_start")

    def _changes(self, stream: DataFrame) -> DataFrame:
        flags = (f"{condition} AS {name}" for name, condition in _HOURLY_COUNTS.items())
        return (
            stream.filter("last_modified_date IS NOT NULL")
            .selectExpr("change_id", "last_modified_date", *flags)
            .dropDuplicates(["change_id"])
            .groupBy(window("last_modified_date", "1 hour"))
            .agg(*(count_if(name).alias(name) for name in _HOURLY_COUNTS))
            .selectExpr("window.start AS hour_start", *_HOURLY_COUNTS)
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(batch_df, **batch_id.mark)


class SegmentChanges(TableJob):
    """Tracks customers whose latest segment differs from their first."""

    INPUT = CUSTOMER_FEED.only(
        "change_id", "customer_id", "total_purchase_amount", "last_modified_date"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = (
            StructType()
            .add("loose_id", TEXT)
            .add("first_segment", TEXT)
            .add("latest_segment", TEXT)
            .add("latest_change_id", BIGINT)
            .add("peak_amount", AMOUNT)
        )
        self.table = UpsertTable(spark, f"{self.root}/segments", schema, "loose_id")

    def _changes(self, stream: DataFrame) -> DataFrame:
        version = expr(
            "struct(last_modified_date, change_id, total_purchase_amount AS amount)"
        )
        return (
            stream.groupBy(CUSTOMER.match_key().alias("loose_id"))
            .agg(
                F.min(version).alias("oldest"),
                F.max(version).alias("latest"),
                F.max("total_purchase_amount").alias("peak_amount"),
            )
            .selectExpr(
                "loose_id",
                f"{PURCHASE_BANDS.label('oldest.amount')} AS first_segment",
                f"{PURCHASE_BANDS.label('latest.amount')} AS latest_segment",
                "latest.change_id AS latest_change_id",
                "peak_amount",
            )
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(batch_df, **batch_id.mark)

    def read(self) -> DataFrame:
        """Return customers whose segment changed, excluding any now back in their first segment."""
        return self.table.read().filter("first_segment <> latest_segment")
