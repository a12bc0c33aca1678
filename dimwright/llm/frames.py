"""Helpers for applying vectorised functions to DataFrames, and other shared query utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimwright.functions.sql import Sql
from dimwright.llm.arrays import columns, find_runs
from dimwright.operators.sizing import input_bytes

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]
"""Output rows, as arrays or lists keyed by column name. Missing columns are filled with nulls."""

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BATCH_BYTES = 2**18


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input too small to give every core a split. Larger input is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if input_bytes(df) < cores * _MIN_SPLIT_BYTES else df


def select_id_and_bytes(documents: DataFrame, *exprs: Sql) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any extra ``exprs``."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(coalesce(text, '') AS BINARY) AS text",
        *exprs,
    )


def let(bindings: Mapping[str, Sql], result: Sql) -> Sql:
    """Build an expression with named bindings, each evaluated once per row.

    Separate columns do not guarantee this: the optimizer may inline one into a lambda that uses
    it, where it would be re-evaluated for every element.
    """
    for name, value in reversed(list(bindings.items())):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def _to_batch(output: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(output.values())))
    arrays = [
        (
            pa.array(output[f.name], f.type)
            if f.name in output
            else pa.nulls(num_rows, f.type)
        )
        for f in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns, coalescing small output batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for output in func(batch for batch in batches if batch.num_rows):
            if (batch := _to_batch(output, arrow_schema)).num_rows:
                buffer.append(batch)
                buffered_bytes += batch.get_total_buffer_size() + 1024
            if buffered_bytes >= _MIN_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, schema)


def _key_runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        key_columns = columns(batch, *keys)
        for start, length in zip(*find_runs(*key_columns)):
            yield tuple(column[start] for column in key_columns), batch.slice(
                start, length
            )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[Any] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's batches, sorted by ``order``. Keys must not be null.

    Unlike ``applyInArrow``, this does not open an Arrow stream per group, so small groups are
    cheap. If a single key numbers the groups from 0, set ``tasks`` to assign them round-robin to
    that many partitions; hash partitioning would give some tasks several groups and others none.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, runs in groupby(_key_runs(batches, keys), itemgetter(0)):
            yield from func(map(itemgetter(1), runs))

    if tasks is None:
        partitioned_df = df.repartition(*keys)
    else:
        partitioned_df = df.repartitionById(tasks, pmod(*keys, tasks).cast("int"))
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), process_groups, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order: Sequence[Any] = (),
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    return stream_groups(
        df,
        keys,
        lambda batches: [func(pa.concat_batches(list(batches)))],
        schema,
        order,
    )
