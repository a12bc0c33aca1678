"""Parse stored model responses into documents.

A decoded *record* represents a JSON object as three parallel arrays: ``keys`` in document order,
``texts`` and ``is_string``. In ``texts``, strings are unquoted, nulls stay null and other values
are compact JSON. The header decodes to a record and each section to an array of records; any other
shape decodes to null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from dimwright.documents.layout import HEADER
from dimwright.documents.strict_json import decode_batches
from dimwright.functions.sql import Sql, literal
from dimwright.model.schema import FLAG, INT, TEXT
from dimwright.operators.latest import get_latest_rows
from dimwright.operators.sizing import repartition_if_small

IS_HTTP_SUCCESS = "coalesce(http_status < 400, false)"
IS_DOCUMENT = "outcome <=> 'ok'"
RESPONSE_ORDER = ("received_at", "response_id")
EXCERPT_LENGTH = 500

_RECORD_SCHEMA = (
    StructType()
    .add("keys", ArrayType(TEXT))
    .add("texts", ArrayType(TEXT))
    .add("is_string", ArrayType(FLAG))
)
_FIXED_COLUMNS = {
    "found_in": TEXT,
    "payload_text": TEXT,
    "payload_object": TEXT,
    "outcome": TEXT,
    "document_json": TEXT,
    "outline": MapType(TEXT, StructType().add("kind", TEXT).add("size", INT)),
    HEADER: _RECORD_SCHEMA,
}


def decode_responses(responses_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``found_in`` and ``columns``; no other field is decoded or serialized.

    found_in        the envelope key that held the payload, 'string', 'whole', or the reason there
                    is no payload: 'http_error', 'not_json' or 'bad_shape'
    payload_text    the payload, if it is a string
    payload_object  the payload as JSON, if it is an object
    outcome         'ok' for a document, else 'not_object' or 'invalid_json'; null without a payload

    JSON that exceeds the Python parser's nesting limit (thousands of levels) has the outcome
    'too_deep'. If the body itself is too deep, found_in is also 'too_deep' and payload_text holds
    the entire body.

    The following columns require ``outcome`` and are null unless it is 'ok':

    document_json   the document as compact JSON
    outline         its top-level keys in order, each with its ``kind`` and, for arrays, ``size``
    header          its header record
    any other name  the records of that section
    """
    decoded_schema = StructType()
    for name in ("found_in", *columns):
        decoded_schema.add(name, _FIXED_COLUMNS.get(name, ArrayType(_RECORD_SCHEMA)))
    bodies_df = repartition_if_small(
        responses_df.withColumn("body", expr(f"IF({IS_HTTP_SUCCESS}, body, NULL)"))
    )
    passthrough_fields = [
        field for field in bodies_df.schema.toNullable() if field.name != "body"
    ]
    return bodies_df.mapInArrow(
        partial(decode_batches, decoded=to_arrow_schema(decoded_schema)),
        StructType([*passthrough_fields, *decoded_schema]),
    ).withColumn("found_in", expr(f"IF({IS_HTTP_SUCCESS}, found_in, 'http_error')"))


def deduplicate_responses(df: DataFrame) -> DataFrame:
    """Deduplicate on ``response_id``. Apply where rows are narrowest to minimize shuffle size."""
    return df.dropDuplicates(["response_id"])


def read_documents(responses_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return responses that contain a document, with the requested ``decode_responses`` columns."""
    decoded_df = decode_responses(responses_df, ["outcome", *columns])
    return decoded_df.where(IS_DOCUMENT).drop("http_status", "found_in", "outcome")


def get_latest_documents(documents_df: DataFrame) -> DataFrame:
    """Return each file's latest document. Later responses without one do not supersede it."""
    return get_latest_rows(documents_df, ["file_id"], RESPONSE_ORDER)


def section_size(name: str) -> Sql:
    """Return SQL for a section's element count in ``outline``; 0 if missing or not an array."""
    return f"coalesce(try_element_at(outline, {literal(name)}).size, 0)"


def unwrap_responses(responses_df: DataFrame) -> DataFrame:
    """Extract each response's payload from any supported envelope, or report why it has none."""
    payload_columns = ["payload_text", "payload_object"]
    decoded_df = decode_responses(deduplicate_responses(responses_df), payload_columns)
    return decoded_df.select("response_id", "file_id", "found_in", *payload_columns)


def parse_payloads(responses_df: DataFrame) -> DataFrame:
    """Parse each payload into a document with its top-level keys, or a reject with an excerpt.

    Malformed JSON is not repaired: payloads that are truncated or wrapped in code fences or prose
    are rejected without failing the job.
    """
    columns = ["outcome", "outline", "payload_text", "document_json"]
    return (
        decode_responses(
            deduplicate_responses(responses_df.where(IS_HTTP_SUCCESS)), columns
        )
        .where("outcome IS NOT NULL")
        .selectExpr(
            "response_id",
            "outcome",
            "map_keys(outline) AS top_keys",
            f"IF({IS_DOCUMENT}, NULL, left(payload_text, {EXCERPT_LENGTH})) AS excerpt",
            "document_json",
        )
    )
