"""Strict JSON decoding, the only step of the document jobs that runs in Python.

Spark's JSON functions accept trailing text, reformat numbers, and lose either key order or the
distinction between "1" and 1. All of these affect how a model response is interpreted, so
responses are decoded here in Arrow batches, and later steps operate on the resulting arrays.

The module is pickled by value with the task, so executors do not need the library installed.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from json.encoder import encode_basestring as _quoted

import pyarrow as pa
from pyspark import cloudpickle

# Envelope keys that services use for the response payload, in priority order.
ENVELOPE_KEYS = (
    "response",
    "result",
    "text",
    "content",
    "output",
    "answer",
    "message",
    "data",
)

_ROWS_PER_BATCH = 128
_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")
_ESCAPE = re.compile(
    r"\\(?:ud[89ab]..\\ud[c-f]..|(ud[89a-f][0-9a-f]{2})|.)", re.IGNORECASE
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_LITERALS = {None: "null", True: "true", False: "false"}
_KINDS = {dict: "object", list: "array"}
_BRACKETS = {dict: "{}", list: "[]"}
_TOO_DEEP = "too_deep"


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(text: str) -> object:
    """Parse JSON or raise ``ValueError``. Numbers are returned as bytes, exactly as written."""
    if _SURROGATE.search(text):
        # Unpaired surrogates are valid JSON but cannot be stored in a UTF-8 column.
        text = _ESCAPE.sub(
            lambda match: _REPLACEMENT_CHAR if match[1] else match[0], text
        )
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )


def _iter_members(container: dict | list) -> Iterator[tuple[str, object]]:
    """Iterate over an object or array as (JSON prefix, member) pairs."""
    if isinstance(container, list):
        return (("," if i else "", member) for i, member in enumerate(container))
    entries = enumerate(container.items())
    return (
        (f"{',' if i else ''}{_quoted(key)}:", member) for i, (key, member) in entries
    )


def to_json(value: object) -> str:
    """Serialize a parsed value as compact JSON. Supports any nesting depth."""
    parts, stack = [], [(_iter_members([value]), "")]
    while stack:
        for prefix, member in stack[-1][0]:
            if isinstance(member, str):
                parts += prefix, _quoted(member)
            elif isinstance(member, bytes):
                parts += prefix, member.decode()
            elif brackets := _BRACKETS.get(type(member)):
                parts += prefix, brackets[0]
                stack.append((_iter_members(member), brackets[1]))
                break
            else:
                parts += prefix, _LITERALS[member]
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)


def _unwrap_payload(body: str | None) -> tuple[str, str | dict | None]:
    """Extract the payload from a response body, returning (location or error code, payload)."""
    try:
        envelope = parse(body or "")
    except ValueError:
        return "not_json", None
    except RecursionError:
        return _TOO_DEEP, body
    if isinstance(envelope, str):
        return "string", envelope
    if not isinstance(envelope, dict):
        return "bad_shape", None
    payload_keys = (
        key for key in ENVELOPE_KEYS if isinstance(envelope.get(key), (str, dict))
    )
    key = next(payload_keys, None)
    return ("whole", envelope) if key is None else (key, envelope[key])


def _parse_document(payload: str | dict | None) -> tuple[str | None, dict | None]:
    """Parse a payload, returning the outcome and the document if it is a JSON object."""
    if payload is None:
        return None, None
    try:
        parsed = parse(payload) if isinstance(payload, str) else payload
    except ValueError:
        return "invalid_json", None
    except RecursionError:
        return _TOO_DEEP, None
    return ("ok", parsed) if isinstance(parsed, dict) else ("not_object", None)


def _to_record(value: object) -> tuple[list, list, list] | None:
    if not isinstance(value, dict):
        return None
    values = value.values()
    texts = [v if type(v) is str or v is None else to_json(v) for v in values]
    return list(value), texts, [type(v) is str for v in values]


def _decode_body(
    body: str | None,
    wanted: Sequence[str],
    objects: Sequence[str],
    arrays: Sequence[str],
) -> dict:
    found_in, payload = _unwrap_payload(body)
    row = {
        "found_in": found_in,
        "payload_text": payload if isinstance(payload, str) else None,
    }
    if "payload_object" in wanted and isinstance(payload, dict):
        row["payload_object"] = to_json(payload)
    if "outcome" not in wanted:
        return row
    row["outcome"], document = _parse_document(payload)
    if document is None:
        return row
    row["outline"] = [
        (
            key,
            (
                _KINDS.get(type(value), "scalar"),
                len(value) if isinstance(value, list) else 0,
            ),
        )
        for key, value in document.items()
    ]
    if "document_json" in wanted:
        row["document_json"] = to_json(document)
    row.update((name, _to_record(document.get(name))) for name in objects)
    present_arrays = (name for name in arrays if isinstance(document.get(name), list))
    row.update((name, list(map(_to_record, document[name]))) for name in present_arrays)
    return row


def decode_batches(
    batches: Iterator[pa.RecordBatch], decoded: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's ``body`` column with the columns of the ``decoded`` schema.

    Struct and list columns are populated from the document's object or array of the same name.
    """
    column_names = decoded.names
    objects = [field.name for field in decoded if pa.types.is_struct(field.type)]
    arrays = [field.name for field in decoded if pa.types.is_list(field.type)]
    decode = partial(_decode_body, wanted=column_names, objects=objects, arrays=arrays)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            passthrough = chunk.drop_columns("body")
            parsed = pa.RecordBatch.from_pylist(
                list(map(decode, chunk["body"].to_pylist())), decoded
            )
            yield pa.record_batch(
                passthrough.columns + parsed.columns,
                passthrough.schema.names + column_names,
            )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
