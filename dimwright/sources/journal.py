"""Persistent execution log.

Each step logs a start event and an end event, so the unfinished steps of a killed run remain
visible. Each event is a small JSON file written without a Spark job, so logging still works when
the cluster itself is failing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from dimwright.functions.sql import literal
from dimwright.model.control import EXECUTION_LOG, FAILED, LOG_EVENTS, STARTED, SUCCESS
from dimwright.operators.events import STEP_COLUMNS, collapse_step_events
from dimwright.operators.numbering import number_rows
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.tables import create_empty_df

ENTRIES_PER_RUN = 10**9
"""Log ID multiplier: log_id = run number * ENTRIES_PER_RUN + entry number within the run."""

_RUN_FOLDER_FORMAT = "{:09d}"
_MAX_MESSAGE_LENGTH = LOG_EVENTS["error_message"].max_length


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _summarize_error(error: Exception) -> str:
    """Return the error message without any trailing Java stack trace."""
    return str(error).partition("\n\tat ")[0] or type(error).__name__


@dataclass
class Step:
    """A log entry for a running step. Its name and row count can be updated until it ends."""

    log_id: int
    procedure_name: str
    step_name: str
    rows_affected: int | None = None


class RunLog:
    """Writes the log entries of a single run, numbered in start order.

    The caller sets ``config_id`` and ``password`` once the connection is resolved. The password is
    then redacted from messages passed to ``fail``.
    """

    def __init__(
        self,
        folder: HadoopFolder,
        run_number: int,
        job_id: int,
        clock: Callable[[], datetime],
    ) -> None:
        self.job_id = job_id
        self.config_id = 0
        self.password: str | None = None
        self._folder = folder
        self._clock = clock
        self._last_id = run_number * ENTRIES_PER_RUN
        self._failed_within = ""

    def start(self, procedure_name: str, step_name: str) -> Step:
        """Log the start of a step and return its entry."""
        step = self._next_step(procedure_name, step_name)
        self._write([self._event(step, 1, STARTED)])
        return step

    def succeed(self, step: Step) -> None:
        self._write([self._event(step, 2, SUCCESS)])

    def fail(self, step: Step, message: str) -> None:
        if self.password:
            message = message.replace(self.password, "***")
        self._write([self._event(step, 2, FAILED, message[:_MAX_MESSAGE_LENGTH])])

    def note(self, procedure_name: str, rows_by_step: Mapping[str, int | None]) -> None:
        """Log informational entries with a success status and no end time."""
        steps = [
            self._next_step(procedure_name, *entry) for entry in rows_by_step.items()
        ]
        if steps:
            self._write([self._event(step, 1, SUCCESS) for step in steps])

    @contextmanager
    def step(self, procedure_name: str, step_name: str) -> Iterator[Step]:
        """Log the block as a step. On an exception, mark the step as failed and re-raise.

        Enclosing steps log the same message, prefixed with the name of the failed procedure.
        """
        step = self.start(procedure_name, step_name)
        self._failed_within = ""
        try:
            yield step
        except Exception as error:
            self.fail(step, self._failed_within + _summarize_error(error))
            self._failed_within = f"{procedure_name} failed: {self._failed_within}"
            raise
        self.succeed(step)

    def record_all(
        self, procedure_name: str, df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Bulk-write one completed log entry per row using a Spark job.

        ``df`` must have step_name and status columns; rows_affected, error_message and config_id
        are optional.
        """
        numbered_df, row_count = number_rows(df, order_by, "log_id", self._last_id)
        defaults = {
            "seq": "explode(array(1, 2))",
            "job_id": literal(self.job_id),
            "config_id": literal(self.config_id),
            "procedure_name": literal(procedure_name),
            "event_time": literal(self._clock().isoformat()),
        }
        columns = [name for name in LOG_EVENTS.names if name in numbered_df.columns]
        default_exprs = (
            f"{sql} AS {name}" for name, sql in defaults.items() if name not in columns
        )
        if row_count:
            events_df = numbered_df.selectExpr(*columns, *default_exprs)
            events_df.write.json(f"{self._folder.path}/{self._last_id + 1}")
        self._last_id += row_count

    def _next_step(
        self, procedure_name: str, step_name: str, row_count: int | None = None
    ) -> Step:
        self._last_id += 1
        return Step(self._last_id, procedure_name, step_name, row_count)

    def _event(
        self, step: Step, seq: int, status: str, message: str | None = None
    ) -> dict:
        return {
            **vars(step),
            "seq": seq,
            "job_id": self.job_id,
            "config_id": self.config_id,
            "status": status,
            "error_message": message,
            "event_time": self._clock().isoformat(),
        }

    def _write(self, events: list[dict]) -> None:
        file_name = "{log_id}-{seq}.json".format(**events[0])
        self._folder.create_text(
            file_name, "".join(json.dumps(event) + "\n" for event in events)
        )


class JobLog:
    """The execution log of a single job. Assumes that its runs are sequential."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job_id: int = 1,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        self.spark = spark
        self.job_id = job_id
        self._folder = HadoopFolder(spark, root)
        self._clock = clock

    def new_run(self) -> RunLog:
        run_number = self._folder.last_number(_RUN_FOLDER_FORMAT) + 1
        folder = HadoopFolder(
            self.spark, f"{self._folder.path}/{_RUN_FOLDER_FORMAT.format(run_number)}"
        )
        return RunLog(folder, run_number, self.job_id, self._clock)

    def events(self) -> DataFrame:
        """Return all events logged so far."""
        if not self._folder.exists():
            return create_empty_df(self.spark, LOG_EVENTS.struct)
        reader = self.spark.read.schema(LOG_EVENTS.struct)
        return reader.json(self._folder.path, recursiveFileLookup=True, mode="FAILFAST")

    def read(self) -> DataFrame:
        """Return the execution log, one row per step, in the schema the monitoring reports use."""
        steps_df = collapse_step_events(
            self.events(), ("job_id", "config_id", *STEP_COLUMNS)
        )
        return steps_df.selectExpr(*EXECUTION_LOG.names)

    def audit_trail(self) -> DataFrame:
        """Return the log with run and entry numbers, omitting nondeterministic timestamps."""
        return self.read().select(
            expr(f"CAST(log_id DIV {ENTRIES_PER_RUN} AS INT) AS run_no"),
            expr(f"CAST(log_id % {ENTRIES_PER_RUN} AS INT) AS entry_no"),
            "procedure_name",
            "step_name",
            "status",
            "rows_affected",
            isnotnull("end_time").alias("has_end_time"),
            "error_message",
        )
