"""Maintain a catalog of each procedure's latest document from the stream of model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimwright.documents.fields import exact_string
from dimwright.documents.layout import HEADER
from dimwright.documents.responses import (
    IS_DOCUMENT,
    decode_responses,
    deduplicate_responses,
    section_size,
)
from dimwright.functions.sql import record
from dimwright.model.schema import BIGINT, INT, TEXT, TIME
from dimwright.model.uploads import MODEL_RESPONSES
from dimwright.sources.scratch import materialize
from dimwright.sources.stored import PlainTable, UpsertTable
from dimwright.streaming.job import BatchId, TableJob

_DOCUMENT_SCHEMA = (
    StructType()
    .add("received_at", TIME)
    .add("response_id", BIGINT)
    .add("target_table", TEXT)
    .add("mapping_rows", INT)
)
_ENTRY_SCHEMA = (
    StructType()
    .add("file_id", BIGINT)
    .add("responses", BIGINT)
    .add("rejected", BIGINT)
    .add("document", _DOCUMENT_SCHEMA)
)
_REJECT_SCHEMA = (
    StructType().add("response_id", BIGINT).add("file_id", BIGINT).add("reason", TEXT)
)


class DocumentCatalog(TableJob):
    """Tracks response counts and the latest document per file, and records each reject once.

    Responses are decoded before the shuffle, so only a few small columns are shuffled or stored.
    """

    INPUT = MODEL_RESPONSES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = UpsertTable(
            spark, f"{self.root}/catalog", _ENTRY_SCHEMA, "file_id"
        )
        self.rejects = PlainTable(spark, f"{self.root}/rejects", _REJECT_SCHEMA)

    def _changes(self, stream: DataFrame) -> DataFrame:
        document_expr = record(
            received_at="received_at",
            response_id="response_id",
            target_table=exact_string(HEADER, "target_table"),
            mapping_rows=section_size("mapping"),
        )
        responses_df = decode_responses(
            stream, ["outcome", "outline", HEADER]
        ).selectExpr(
            "response_id",
            "file_id",
            f"IF({IS_DOCUMENT}, NULL, coalesce(outcome, found_in)) AS reason",
            f"IF({IS_DOCUMENT}, {document_expr}, NULL) AS document",
        )
        return deduplicate_responses(responses_df)

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        responses_df = materialize(batch_df, self.spark)
        if not batch_id.is_in(self.rejects):
            rejected_df = responses_df.filter("reason IS NOT NULL").drop("document")
            self.rejects.append(rejected_df, **batch_id.mark)
        incoming_df = responses_df.selectExpr(
            "file_id", "1L AS responses", "nvl2(reason, 1L, 0L) AS rejected", "document"
        )
        affected_keys_df = responses_df.select("file_id").distinct()
        updates_df = (
            self.table.read()
            .join(affected_keys_df, "file_id", "left_semi")
            .unionByName(incoming_df)
            .groupBy("file_id")
            .agg(
                F.sum("responses").alias("responses"),
                F.sum("rejected").alias("rejected"),
                F.max("document").alias("document"),
            )
        )
        self.table.upsert(updates_df, **batch_id.mark)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "file_id",
            "responses",
            "rejected",
            "document.response_id AS current_response_id",
            "document.target_table",
            "document.mapping_rows",
        )
