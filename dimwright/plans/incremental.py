"""Incremental load that extracts only the rows modified since the previous load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.functions.sql import literal
from dimwright.model.control import DEFAULT_CONNECTION
from dimwright.operators.merge import ACTION
from dimwright.plans.load import Upstream, run_load
from dimwright.plans.warehouse import Warehouse


def extracted_through(warehouse: Warehouse) -> datetime | None:
    """Return the high watermark of loaded upstream changes, or None for an empty dimension.

    The first incremental load uses the latest load timestamp. Later loads use the watermark
    published by the previous one, because repairs also advance load timestamps without reading
    the source.
    """
    version = warehouse.dimension.current()
    if watermark := version.marks.get("extracted_through"):
        return datetime.fromisoformat(watermark)
    return (
        warehouse.dimension.read(version)
        .agg(F.max(warehouse.spec.load_stamp))
        .first()[0]
    )


def run_incremental_load(
    warehouse: Warehouse,
    upstream: Upstream,
    *,
    run_time: datetime,
    connection_name: str = DEFAULT_CONNECTION,
    use_local_source: bool = False,
) -> DataFrame:
    """Load rows whose modified timestamp is null or after the watermark, and return their outcomes.

    The filter is pushed down to the source. The watermark advances to ``run_time`` atomically with
    the dimension, so a failed load skips no rows. Upstream changes that do not update the modified
    timestamp are missed until the next full load.
    """
    spec = warehouse.spec
    if (modified_col := spec.modified_stamp) is None:
        raise ValueError(f"{spec.source.name} declares no modified_stamp")
    watermark = extracted_through(warehouse)
    base_version = warehouse.dimension.current()
    run_load(
        warehouse,
        upstream,
        run_time=run_time,
        connection_name=connection_name,
        use_local_source=use_local_source,
        only_where=watermark
        and f"{modified_col} IS NULL OR {modified_col} > {literal(watermark)}",
        marks={"extracted_through": run_time.isoformat()},
    )
    outcomes_df = warehouse.dimension.with_outcomes(
        warehouse.staging.read(), base_version
    )
    return outcomes_df.select(spec.business_key, modified_col, ACTION, "stored_key")
