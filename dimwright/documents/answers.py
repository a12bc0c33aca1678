"""Send pending model requests and persist the raw responses."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dimwright.documents.model_calls import Model, answer_batches
from dimwright.documents.responses import IS_HTTP_SUCCESS
from dimwright.model.schema import BIGINT, INT, TEXT, TIME
from dimwright.model.uploads import MODEL_RESPONSES
from dimwright.operators.numbering import number_rows
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.stored import PlainTable
from dimwright.sources.tables import create_empty_df

_RESPONSE_SCHEMA = (
    StructType()
    .add("response_id", BIGINT)
    .add("file_id", BIGINT)
    .add("request_key", TEXT)
    .add("received_at", TIME)
    .add("http_status", INT)
    .add("body", TEXT)
)
_RECEIPT_SCHEMA = StructType(
    [
        _RESPONSE_SCHEMA["received_at"],
        _RESPONSE_SCHEMA["http_status"],
        _RESPONSE_SCHEMA["body"],
    ]
).add("receipt", TEXT)

CALLS_PER_TASK = 16
"""Concurrent model calls per task. Calls are I/O-bound, so they can share one core."""


class ResponseStore:
    """Append-only store of language model responses."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = PlainTable(spark, root, _RESPONSE_SCHEMA)
        self._receipts = HadoopFolder(spark, f"{self._table.root}/receipts")

    def read(self) -> DataFrame:
        """Return all responses, including failures, in the schema the document jobs expect."""
        return self._table.read().selectExpr(*MODEL_RESPONSES.names)

    def _left_over(self) -> DataFrame:
        """Read the receipts (checkpointed responses) of runs that stopped before committing."""
        spark = self._table.spark
        if not self._receipts.names():
            return create_empty_df(spark, _RECEIPT_SCHEMA)
        receipts = spark.read.schema(_RECEIPT_SCHEMA).parquet(
            self._receipts.path, recursiveFileLookup=True
        )
        return receipts.dropDuplicates(["receipt"])

    def request(self, requests: DataFrame, model: Model, concurrency: int = 64) -> int:
        """Send each ``file_id``'s ``prompt`` unless it already succeeded; return the pending count.

        Requests that timed out, returned an HTTP error or have a changed prompt are resent on the
        next run. At most ``concurrency`` model calls are in flight. ``requests`` is evaluated more
        than once, so pass a materialized table.

        Responses are checkpointed as receipts until they are committed, so the next run can recover
        them after a failure. A batch is only sent twice if its executor is lost.
        """
        table = self._table
        snapshot = table.current()
        last_id = snapshot.marks.get("last_response_id", 0)
        keyed_requests = requests.selectExpr(
            "file_id",
            "prompt",
            "sha2(concat(file_id, ' ', prompt), 256) AS request_key",
        )
        history = (
            table.read(snapshot)
            .groupBy("request_key")
            .agg(
                F.count("*").alias("tries"),
                expr(f"bool_or({IS_HTTP_SUCCESS}) AS answered"),
            )
        )
        pending = (
            keyed_requests.join(history, "request_key", "left")
            .filter("answered IS NOT TRUE")
            .withColumn(
                "receipt", expr("concat(request_key, '-', coalesce(tries, 0) + 1)")
            )
            .select("file_id", "request_key", "receipt")
        )
        num_tasks = ceil(concurrency / CALLS_PER_TASK)
        uncommitted = self._left_over()
        with scratch_scope(
            table.spark
        ), self._receipts.subfolder_until_done() as receipts_dir:
            numbered, count = number_rows(pending, ["file_id"], "response_id", last_id)
            if count:
                call_model = partial(
                    answer_batches,
                    model=model,
                    receipts=HadoopFolder(table.spark, receipts_dir).qualified(),
                    calls_at_once=concurrency // num_tasks,
                )
                responses = (
                    numbered.join(uncommitted, "receipt", "left_anti")
                    .join(requests.select("file_id", "prompt"), "file_id")
                    .select(
                        "response_id", "file_id", "request_key", "receipt", "prompt"
                    )
                    .repartition(num_tasks, "response_id")
                    .sortWithinPartitions("response_id")
                    .mapInArrow(call_model, _RESPONSE_SCHEMA)
                )
                recovered = numbered.join(uncommitted, "receipt").drop("receipt")
                table.append(
                    responses.unionByName(recovered), last_response_id=last_id + count
                )
        return count
