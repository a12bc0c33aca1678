"""Aggregate append-only log events into an execution log with one row per step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

STEP_COLUMNS = (
    "procedure_name",
    "step_name",
    "status",
    "rows_affected",
    "error_message",
)


def collapse_step_events(
    events: DataFrame, columns: Sequence[str] = STEP_COLUMNS
) -> DataFrame:
    """Return one row per step with ``columns`` from its latest event and its start and end times.

    Events are ordered only by ``seq``, so duplicates, out-of-order arrival and clock skew do not
    affect which is latest. ``start_time`` is null if the start event is missing, and ``end_time``
    is null if the step has no end event. ``events`` may be a streaming DataFrame.
    """
    return (
        events.groupBy("log_id")
        .agg(
            expr(
                f"max_by(struct(seq, event_time, {', '.join(columns)}), seq) AS latest"
            ),
            expr("min(IF(seq = 1, event_time, NULL)) AS start_time"),
        )
        .selectExpr(
            "log_id",
            *(f"latest.{name}" for name in columns),
            "start_time",
            "IF(latest.seq > 1, latest.event_time, NULL) AS end_time",
        )
    )
