"""Entry points for running the document jobs on a folder of Parquet tables.

Jobs that write output publish to ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Rerunning a job replaces its previous output.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dimwright.documents import (
    audits,
    export,
    generate,
    responses,
    sheets,
    uploads,
    workbooks,
)
from dimwright.documents.layout import HEADER, SECTION_BY_NAME
from dimwright.documents.measured import MAX_DOMAIN_VALUES, build_profiled_sheets
from dimwright.documents.responses import (
    IS_DOCUMENT,
    deduplicate_responses,
    read_documents,
)
from dimwright.documents.stated_checks import extract_documented_checks, run_checks
from dimwright.documents.template import BUILT_IN_TEMPLATE
from dimwright.model.control import DEFAULT_RUN_TIME, EXECUTION_LOG
from dimwright.model.customer import CUSTOMER
from dimwright.model.uploads import (
    MODEL_RESPONSES,
    PROMPT_TEMPLATES,
    SQL_FILES,
    WAREHOUSE_DOCUMENTS,
    WORKBOOK_ROWS,
)
from dimwright.plans.published import current_table
from dimwright.profiling.queries import customer_datasets
from dimwright.quality.customer_rules import health_checks
from dimwright.session import run_concurrently
from dimwright.sources.scratch import materialize, resolve_output_folder
from dimwright.sources.tables import read_delivered, read_table, read_tables
from dimwright.sources.versions import VersionedFolder

_RESPONSE_IDS = {"response_id": "bigint"}
_UPLOAD_TABLES = (SQL_FILES, WORKBOOK_ROWS, PROMPT_TEMPLATES)

_CUSTOMER_HEADER = {
    "project_name": "Customer warehouse",
    "module": "Customer dimension",
    "source_system": "CRM",
    "target_system": "Warehouse",
    "author": "dimwright",
    "version": "1",
    "status": "Measured",
    "execution_frequency": "Nightly",
}


def _get_versioned_output(
    spark: SparkSession, output_dir: str | None, label: str
) -> VersionedFolder:
    return VersionedFolder(spark, resolve_output_folder(spark, output_dir, label))


def workbooks_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each example workbook as titled Markdown tables to embed in a request."""
    return workbooks.workbooks_to_markdown(read_table(spark, data_dir, WORKBOOK_ROWS))


def unsupported_example_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find example workbook columns that the eight sheets do not support."""
    return workbooks.unsupported_headings(read_table(spark, data_dir, WORKBOOK_ROWS))


def build_model_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a request for each valid upload and a rejection reason for each invalid one."""
    requests_df = uploads.build_requests(
        *(read_delivered(spark, data_dir, t) for t in _UPLOAD_TABLES)
    )
    with _get_versioned_output(spark, output_dir, "requests").replacing() as folder:
        accepted_df = uploads.write_requests(requests_df, folder).filter(
            "status = 'accepted'"
        )
    return accepted_df.select("file_id", "has_example", "prompt", "prompt_chars")


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload from each stored response."""
    return responses.unwrap_responses(read_table(spark, data_dir, MODEL_RESPONSES))


def parse_payloads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed documents and the rejects, and return each payload's parse outcome."""
    responses_df = read_delivered(spark, data_dir, MODEL_RESPONSES)
    parsed_df = materialize(responses.parse_payloads(responses_df))
    rejected_df = parsed_df.filter(f"NOT {IS_DOCUMENT}").select(
        "response_id", "outcome", "excerpt"
    )
    with _get_versioned_output(spark, output_dir, "payloads").replacing() as folder:
        run_concurrently(
            spark,
            [
                lambda: export.write_json(
                    parsed_df.filter(IS_DOCUMENT), folder, ["response_id"]
                ),
                lambda: rejected_df.write.json(f"{folder}/rejects"),
            ],
        )
    return parsed_df.drop("document_json")


def unpivot_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each document's header into 18 ordered label/value rows."""
    documents_df = read_documents(
        read_table(spark, data_dir, MODEL_RESPONSES), [HEADER]
    )
    return sheets.unpivot_header(deduplicate_responses(documents_df), ["response_id"])


def _read_all_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    deduplicated_df = deduplicate_responses(
        read_table(spark, data_dir, MODEL_RESPONSES)
    )
    return read_documents(deduplicated_df, list(SECTION_BY_NAME))


def resolve_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record key each display heading resolves to and the rule that matched."""
    return sheets.resolve_fields(_read_all_sections(spark, data_dir))


def flatten_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's seven sections into ordered rows of text."""
    return sheets.flatten_sections(_read_all_sections(spark, data_dir), ["response_id"])


def export_sections(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each document as JSON and eight CSV sheets, then read the output back for metrics."""
    deduplicated_df = deduplicate_responses(
        read_delivered(spark, data_dir, MODEL_RESPONSES)
    )
    documents_df = materialize(read_documents(deduplicated_df, export.DOCUMENT_COLUMNS))
    with _get_versioned_output(spark, output_dir, "sheets").replacing() as folder:
        run_concurrently(
            spark,
            export.build_document_writers(documents_df, folder, list(_RESPONSE_IDS)),
        )
    return export.measure_export(spark, folder, _RESPONSE_IDS)


def generate_mapping_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the document pipeline end to end and return the status of each upload."""
    tables = (
        read_delivered(spark, data_dir, t) for t in (*_UPLOAD_TABLES, MODEL_RESPONSES)
    )
    return generate.generate_documents(
        *tables, _get_versioned_output(spark, output_dir, "documents")
    )


def document_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_dir: str | None = None,
    template_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write requests and documents for .sql files under ``sql_dir`` (default ``<data_dir>/sql``)."""
    template = (
        Path(template_file).read_text("utf-8") if template_file else BUILT_IN_TEMPLATE
    )
    return generate.generate_folder_documents(
        sql_dir or f"{data_dir}/sql",
        read_delivered(spark, data_dir, MODEL_RESPONSES),
        _get_versioned_output(spark, output_dir, "documents"),
        template=template,
    )


def run_documented_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the health checks defined in saved documents and compare actual and expected results."""
    schemas = (CUSTOMER.source, CUSTOMER.staging, CUSTOMER.target, EXECUTION_LOG)
    tables = {
        schema.name: current_table(spark, data_dir, warehouse, schema)
        for schema in schemas
    }
    checks_df = extract_documented_checks(
        read_table(spark, data_dir, WAREHOUSE_DOCUMENTS)
    )
    return run_checks(checks_df, tables, run_time)


def document_from_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
    warehouse: str | None = None,
    domain_values: int = MAX_DOMAIN_VALUES,
) -> DataFrame:
    """Write the customer load's eight sheets from table profiles and return their rows."""
    datasets = customer_datasets(spark, data_dir, warehouse)
    profiled_sheets = build_profiled_sheets(
        CUSTOMER,
        datasets,
        health_checks(run_time),
        run_time,
        _CUSTOMER_HEADER,
        domain_values,
    )
    with _get_versioned_output(
        spark, output_dir, "measured-document"
    ).replacing() as folder:
        run_concurrently(spark, export.build_sheet_writers(profiled_sheets, folder))
    return export.read_sheets(spark, folder, {}).select(
        "sheet", "row_no", "cells", "highlighted"
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document against the structure specified in the request."""
    return audits.validate_documents(read_table(spark, data_dir, MODEL_RESPONSES))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's unmapped, unused and unknown columns, and duplicate mappings."""
    return audits.mapping_coverage(read_table(spark, data_dir, MODEL_RESPONSES))


def narrowing_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documented mappings whose target type is narrower than the source type."""
    return audits.narrowing_mappings(read_table(spark, data_dir, MODEL_RESPONSES))


def ungrounded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped columns that do not appear in the documented procedure."""
    return audits.ungrounded_columns(
        *read_tables(spark, data_dir, MODEL_RESPONSES, SQL_FILES)
    )


def document_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column mappings that changed between revisions of a procedure's document."""
    return audits.document_revision_diff(read_table(spark, data_dir, MODEL_RESPONSES))
