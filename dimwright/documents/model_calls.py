"""Calling a language model from inside Python tasks.

Executors need not have the library installed: the module is sent to them with the task.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, ThreadPoolExecutor
from datetime import UTC, datetime
from hashlib import sha256
from http.client import HTTPException

import pyarrow as pa
from pyarrow import parquet
from pyspark import cloudpickle

from dimwright.sources.task_files import open_folder

Model = Callable[[str], tuple[int | None, str | None]]
"""Takes a prompt and returns the HTTP status and the raw body; both are None after a timeout."""

_RECEIPT_SCHEMA = pa.schema(
    {
        "receipt": pa.string(),
        "received_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_CALLS_PER_THREAD = 4


def http_model(
    url: str,
    *,
    headers: Mapping[str, str] | None = None,
    fields: Mapping[str, object] | None = None,
    timeout: float = 120,
) -> Model:
    """A model behind an endpoint that takes a JSON object with ``prompt`` and any other ``fields``.

    Credentials belong in ``headers``. They travel with the tasks and are never stored.
    """
    all_headers = {"Content-Type": "application/json", **(headers or {})}

    def ask(prompt: str) -> tuple[int | None, str | None]:
        content = json.dumps({**(fields or {}), "prompt": prompt}).encode()
        request = urllib.request.Request(url, content, all_headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode(errors="replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    return ask


def _call_model(model: Model, receipt: str, prompt: str) -> dict:
    status, body = model(prompt)
    received_at = datetime.now(UTC).replace(tzinfo=None)
    return dict(
        zip(_RECEIPT_SCHEMA.names, (receipt, received_at, status, body), strict=True)
    )


def _fetch_responses(
    prompts: Mapping[str, str], model: Model, receipts: str, pool: Executor
) -> pa.Table:
    """The answers to one batch, asking only for those that its receipt file does not hold yet."""
    system, base = open_folder(receipts)
    path = f"{base}/{sha256(' '.join(prompts).encode()).hexdigest()}.parquet"
    saved = system.get_file_info(path).is_file
    rows = parquet.read_table(path, filesystem=system).to_pylist() if saved else []
    known = {row["receipt"]: row for row in rows}
    calls = {
        r: pool.submit(_call_model, model, r, text)
        for r, text in prompts.items()
        if r not in known
    }
    known |= {
        receipt: call.result()
        for receipt, call in calls.items()
        if not call.exception()
    }
    if calls:
        unfinished = f"{base}/.{uuid.uuid4().hex}"
        system.create_dir(base)
        arrived = pa.Table.from_pylist(list(known.values()), _RECEIPT_SCHEMA)
        parquet.write_table(arrived, unfinished, filesystem=system)
        system.move(unfinished, path)
    return pa.Table.from_pylist(
        [known.get(r) or calls[r].result() for r in prompts], _RECEIPT_SCHEMA
    )


def answer_batches(
    batches: Iterator[pa.RecordBatch], model: Model, receipts: str, calls_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Replace each ``receipt`` and ``prompt`` by the model's answer, several calls at a time.

    The answers to each small batch are saved in one file under ``receipts``, even if a call raises.
    A task that is run again reads them from there instead of asking again.
    """
    with ThreadPoolExecutor(calls_at_once) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_THREAD * calls_at_once):
                rows = batch.slice(start, _CALLS_PER_THREAD * calls_at_once)
                prompts = dict(
                    zip(rows["receipt"].to_pylist(), rows["prompt"].to_pylist())
                )
                (added,) = (
                    _fetch_responses(prompts, model, receipts, pool)
                    .drop("receipt")
                    .to_batches()
                )
                kept = rows.drop_columns(["receipt", "prompt"])
                names = kept.schema.names + added.schema.names
                yield pa.record_batch(kept.columns + added.columns, names)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
