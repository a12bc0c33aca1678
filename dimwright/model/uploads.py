"""Schemas of the input tables used to generate mapping documents."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, BinaryType

from dimwright.model.schema import BIGINT, INT, TEXT, TIME, Field, TableSchema

SQL_FILES = TableSchema(
    "sql_files",
    (
        Field("file_id", BIGINT, required=True),
        Field("file_name", TEXT, required=True),
        Field("uploaded_at", TIME, required=True),
        Field("template_name", TEXT),
        Field("workbook_id", BIGINT),
        Field("file_bytes", BinaryType(), required=True),
    ),
    unique=("file_id",),
    description="Uploaded stored procedures",
)

PROMPT_TEMPLATES = TableSchema(
    "prompt_templates",
    (
        Field("template_name", TEXT, required=True),
        Field("template_text", TEXT, required=True),
    ),
    unique=("template_name",),
    description="Templates of requests to the language model",
)

WORKBOOK_ROWS = TableSchema(
    "workbook_rows",
    (
        Field("workbook_id", BIGINT, required=True),
        Field("sheet_no", INT, required=True),
        Field("sheet_name", TEXT, required=True),
        Field("row_no", INT, required=True),
        Field("cells", ArrayType(TEXT), "Null on the only row of an empty sheet"),
    ),
    description="Cells of the example workbooks that documents should resemble",
)

MODEL_RESPONSES = TableSchema(
    "model_responses",
    (
        Field(
            "response_id",
            BIGINT,
            "Repeated where a row was stored twice",
            required=True,
        ),
        Field("file_id", BIGINT, required=True),
        Field("received_at", TIME, required=True),
        Field("http_status", INT, "Null after a timeout"),
        Field("body", TEXT),
    ),
    description="Raw answers of the language model",
)

WAREHOUSE_DOCUMENTS = TableSchema(
    "warehouse_documents",
    (
        Field("document_id", BIGINT, required=True),
        Field("body", TEXT, "JSON without an envelope"),
    ),
    unique=("document_id",),
    description="Saved mapping documents whose health checks query the warehouse",
)
