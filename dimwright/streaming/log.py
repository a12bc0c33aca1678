"""Streaming jobs for log events, which may be late, out of order or duplicated."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dimwright.functions.sql import literal
from dimwright.model.control import EXECUTION_LOG, LOG_EVENTS, STARTED
from dimwright.model.schema import TIME
from dimwright.operators.events import STEP_COLUMNS, collapse_step_events
from dimwright.sources.scratch import materialize_measured
from dimwright.sources.stored import UpsertTable
from dimwright.sources.versions import Version
from dimwright.streaming.job import BatchId, TableJob


def _select_log_schema(*names: str) -> StructType:
    return StructType([EXECUTION_LOG.struct[name] for name in names])


def _get_max_event_time(version: Version) -> str:
    return version.marks.get("clock", str(datetime.min))


class LiveRunLog(TableJob):
    """Upserts log events into the execution log, keeping one row per step."""

    INPUT = LOG_EVENTS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = _select_log_schema("log_id", *STEP_COLUMNS, "start_time", "end_time")
        self.table = UpsertTable(spark, f"{self.root}/log", schema, "log_id")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return collapse_step_events(stream)

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(batch_df, **batch_id.mark)


class OverdueSteps(TableJob):
    """Alerts on overdue steps that ended late ('slow') or are still open ('never_closed').

    Each batch upserts only the affected steps and commits the maximum event time seen so far.
    Open steps are checked against that time on read, so advancing it requires no rewrites. An end
    event timestamped within the deadline clears the alert, however late it arrives.
    """

    INPUT = LOG_EVENTS.only(
        "log_id", "seq", "job_id", "procedure_name", "status", "event_time"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_duration: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, root)
        schema = _select_log_schema("log_id", "job_id", "procedure_name", "start_time")
        schema.add("closed_at", TIME)
        self.table = UpsertTable(spark, f"{self.root}/alerts", schema, "log_id")
        self._deadline = f"start_time + {literal(max_duration)}"

    def _changes(self, stream: DataFrame) -> DataFrame:
        start_expr = "struct(job_id, procedure_name, event_time AS start_time)"
        return (
            stream.groupBy("log_id")
            .agg(
                expr(
                    f"min(IF(seq = 1 AND status = '{STARTED}', {start_expr}, NULL)) AS opening"
                ),
                expr("min(IF(seq > 1, event_time, NULL)) AS closed_at"),
                F.max("event_time").alias("last_event"),
            )
            .select("log_id", "opening.*", "closed_at", "last_event")
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        steps_df, metrics = materialize_measured(
            batch_df, self.spark, clock=F.max("last_event").cast("string")
        )
        max_event_time = max(
            metrics["clock"] or "", _get_max_event_time(self.table.current())
        )
        started_df = steps_df.drop("last_event").filter("start_time IS NOT NULL")
        self.table.upsert(started_df, clock=max_event_time, **batch_id.mark)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        version = self.table.current()
        max_event_time = literal(datetime.fromisoformat(_get_max_event_time(version)))
        return (
            self.table.read(version)
            .filter(f"coalesce(closed_at, {max_event_time}) > {self._deadline}")
            .withColumn("alert", expr("nvl2(closed_at, 'slow', 'never_closed')"))
        )
