"""Build language model requests from uploaded stored procedures."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, isnull, length

from dimwright.documents.workbooks import workbooks_to_markdown
from dimwright.functions.sql import Sql, literal
from dimwright.operators.sizing import text_bytes, repartition_if_small
from dimwright.operators.skew import lookup_join
from dimwright.sources.file_tree import read_files
from dimwright.sources.scratch import materialize_measured

logger = logging.getLogger(__name__)

# Template placeholders, fallback text for a missing example, and the default template name.
SQL_PLACEHOLDER = "{sql_content}"
EXAMPLE_PLACEHOLDER = "{reference_content}"
NO_EXAMPLE = (
    "No reference document provided. Use the default structure described above."
)
DEFAULT_TEMPLATE = "standard"

SQL_SUFFIX = ".sql"
DOCUMENT_PREFIX = "MappingDocument_"

SQL_TEXT = "CAST(file_bytes AS STRING)"
IS_UTF8 = f"is_valid_utf8({SQL_TEXT})"
IS_SQL_NAME = f"endswith(lower(file_name), '{SQL_SUFFIX}')"
DOCUMENT_NAME = f"concat('{DOCUMENT_PREFIX}', left(file_name, length(file_name) - {len(SQL_SUFFIX)}))"


class ScannedProcedures(NamedTuple):
    """Stored procedure files found in a directory tree."""

    texts: DataFrame
    """Readable files: path, file_name, document_name, sql_text, byte_count and char_count."""
    unreadable: DataFrame
    """Files that are not valid UTF-8: path and byte_count. No repair is attempted."""


def scan_procedures(spark: SparkSession, root: str) -> ScannedProcedures:
    """Read each .sql file under ``root`` in full, preserving byte order marks and line endings."""
    files, metrics = materialize_measured(
        read_files(spark, root, SQL_SUFFIX).selectExpr(
            "path",
            "file_name",
            f"{DOCUMENT_NAME} AS document_name",
            f"try_validate_utf8({SQL_TEXT}) AS sql_text",
            "CAST(length(file_bytes) AS BIGINT) AS byte_count",
        ),
        unreadable=count_if(isnull("sql_text")),
    )
    if metrics["unreadable"]:
        logger.warning(
            "%d files below %s are not valid UTF-8", metrics["unreadable"], root
        )
    readable_files = files.filter("sql_text IS NOT NULL")
    return ScannedProcedures(
        readable_files.withColumn("char_count", length("sql_text").cast("long")),
        files.filter("sql_text IS NULL").select("path", "byte_count"),
    )


def render_template(template: Sql, sql_text: Sql, example: Sql = "NULL") -> Sql:
    """Substitute the full procedure text and example workbook into a template verbatim.

    The example is substituted last, so an example placeholder in the procedure is also replaced.
    """
    with_sql = f"replace({template}, {literal(SQL_PLACEHOLDER)}, {sql_text})"
    example = f"coalesce({example}, {literal(NO_EXAMPLE)})"
    return f"replace({with_sql}, {literal(EXAMPLE_PLACEHOLDER)}, {example})"


def build_requests(
    files: DataFrame, workbook_rows: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return each upload with its rendered ``prompt``, or a rejection reason in ``refusal``."""
    examples, metrics = materialize_measured(
        workbooks_to_markdown(workbook_rows).select("workbook_id", "markdown"),
        size=text_bytes("markdown"),
    )
    template_name = f"coalesce(nullif(trim(template_name), ''), '{DEFAULT_TEMPLATE}')"
    uploads = repartition_if_small(files).withColumn(
        "template_name", expr(template_name)
    )
    with_example = lookup_join(
        uploads,
        examples,
        "workbook_id",
        spread_by=["file_id"],
        lookup_bytes=metrics["size"],
    )
    joined = lookup_join(
        with_example, templates, "template_name", spread_by=["file_id"]
    )

    rejection_reason = f"""CASE
        WHEN NOT {IS_SQL_NAME} THEN 'not_sql'
        WHEN NOT {IS_UTF8} THEN 'not_utf8'
        WHEN workbook_id IS NOT NULL AND markdown IS NULL THEN 'no_workbook'
        WHEN template_text IS NULL THEN 'no_template'
    END"""
    prompt = render_template("template_text", SQL_TEXT, "markdown")
    return (
        joined.withColumn("refusal", expr(rejection_reason))
        .selectExpr(
            "file_id",
            "file_name",
            "refusal",
            "workbook_id IS NOT NULL AS has_example",
            f"IF(refusal IS NULL, {prompt}, NULL) AS prompt",
        )
        .withColumn("prompt_chars", length("prompt").cast("long"))
    )


def write_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Write the output of ``build_requests`` to Parquet and read it back.

    Both partitions are written in one pass: ``uploads/status=accepted`` contains the requests,
    and ``uploads/status=refused`` contains the rejected uploads with their reasons.
    """
    with_status = requests.withColumn(
        "status", expr("nvl2(refusal, 'refused', 'accepted')")
    )
    with_status.write.partitionBy("status").parquet(f"{folder}/uploads")
    return requests.sparkSession.read.schema(with_status.schema).parquet(
        f"{folder}/uploads"
    )
