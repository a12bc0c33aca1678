"""End-to-end document generation job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from dimwright.documents import export
from dimwright.documents.layout import SECTION_BY_NAME
from dimwright.documents.responses import (
    IS_HTTP_SUCCESS,
    IS_DOCUMENT,
    RESPONSE_ORDER,
    decode_responses,
    section_size,
)
from dimwright.documents.template import BUILT_IN_TEMPLATE
from dimwright.documents.uploads import (
    DOCUMENT_NAME,
    SQL_SUFFIX,
    SQL_TEXT,
    render_template,
    build_requests,
    write_requests,
)
from dimwright.functions.sql import Sql, literal
from dimwright.operators.latest import get_latest_rows
from dimwright.session import run_concurrently
from dimwright.sources.file_tree import read_files
from dimwright.sources.scratch import materialize
from dimwright.sources.versions import VersionedFolder

DOCUMENT_IDS = {"file_id": "bigint", "document_name": "string", "response_id": "bigint"}
"""ID columns of a generated document. ``file_id`` distinguishes uploads with the same name."""


def _join_latest_responses(uploads: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each upload to its latest response, adding the outcome and, if 'ok', the document."""
    latest_responses = get_latest_rows(responses, ["file_id"], RESPONSE_ORDER)
    joined = (
        uploads.select("file_id", "file_name", "refusal")
        .join(latest_responses, "file_id", "left")
        .withColumn("body", expr("IF(refusal IS NULL, body, NULL)"))
    )
    outcome = f"""CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN response_id IS NULL THEN 'no_response'
        WHEN NOT {IS_HTTP_SUCCESS} THEN 'http_error'
        WHEN NOT {IS_DOCUMENT} THEN 'bad_payload'
        ELSE 'ok'
    END"""
    section_rows = " + ".join(["0L", *map(section_size, SECTION_BY_NAME)])
    return decode_responses(
        joined, ["outcome", "outline", *export.DOCUMENT_COLUMNS]
    ).selectExpr(
        "file_id",
        "file_name",
        f"{outcome} AS outcome",
        f"IF({IS_DOCUMENT}, {DOCUMENT_NAME}, NULL) AS document_name",
        f"IF({IS_DOCUMENT}, response_id, NULL) AS response_id",
        f"IF({IS_DOCUMENT}, {section_rows}, NULL) AS section_rows",
        *export.DOCUMENT_COLUMNS,
    )


def _write_documents(
    uploads: DataFrame, responses: DataFrame, folder: str
) -> DataFrame:
    """Write documents for the stored uploads, and the failure reason for each missing document."""
    results = materialize(_join_latest_responses(uploads, responses))
    failures = results.filter(f"NOT {IS_DOCUMENT}").select(
        "file_id", "file_name", "outcome"
    )
    run_concurrently(
        uploads.sparkSession,
        [
            lambda: failures.write.json(f"{folder}/failures"),
            *export.build_document_writers(
                results.filter(IS_DOCUMENT), folder, list(DOCUMENT_IDS)
            ),
        ],
    )
    return results.select(
        "file_id", "outcome", "document_name", "response_id", "section_rows"
    )


def generate_documents(
    files: DataFrame,
    workbook_rows: DataFrame,
    templates: DataFrame,
    responses: DataFrame,
    output: VersionedFolder,
) -> DataFrame:
    """Generate documents from uploads and stored responses, and return each upload's outcome.

    The published folder contains ``uploads`` (rendered requests), ``documents`` (parsed JSON), the
    eight sheets, and ``failures`` (the reason for each missing document). Only the latest response
    per file is used. No external service is called, and failures are isolated per upload.
    """
    with output.replacing() as folder:
        uploads = write_requests(
            build_requests(files, workbook_rows, templates), folder
        )
        return _write_documents(uploads, responses, folder)


def generate_folder_documents(
    root: str,
    responses: DataFrame,
    output: VersionedFolder,
    *,
    template: str = BUILT_IN_TEMPLATE,
    file_id: Sql = "xxhash64(path)",
) -> DataFrame:
    """Generate documents for every .sql file under ``root`` using a single template.

    Works like ``generate_documents``. ``file_id`` is a SQL expression over the relative ``path``.
    It must be unique per file and is the join key to ``responses``. Run once to write the requests,
    then again once responses are available to write the documents. Each result row ends with the
    row and character counts read back from that file's exported sheets.
    """
    requests = (
        read_files(output.spark, root, SQL_SUFFIX)
        .withColumn("sql_text", expr(f"try_validate_utf8({SQL_TEXT})"))
        .selectExpr(
            f"CAST({file_id} AS BIGINT) AS file_id",
            "path",
            "file_name",
            "nvl2(sql_text, NULL, 'not_utf8') AS refusal",
            "CAST(length(sql_text) AS BIGINT) AS sql_chars",
            f"{render_template(literal(template), 'sql_text')} AS prompt",
        )
    )
    with output.replacing() as folder:
        uploads = write_requests(requests, folder)
        results = _write_documents(uploads, responses, folder)
    export_metrics = (
        export.read_sheets(output.spark, folder, DOCUMENT_IDS)
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            expr("sum(length(array_join(cells, ''))) AS total_chars"),
        )
    )
    return (
        uploads.join(results, "file_id")
        .join(export_metrics, "file_id", "left")
        .select(
            *("file_id", "file_name", "outcome", "sql_chars", "prompt"),
            *("document_name", "response_id", "row_count", "total_chars"),
        )
    )
