"""Backfill missed nightly loads from the change feed."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnotnull, lit, xxhash64

from dimwright.functions.sql import literal
from dimwright.model.control import LOAD
from dimwright.model.dimension import DimensionSpec
from dimwright.operators import merge
from dimwright.operators.latest import get_latest_rows
from dimwright.operators.merge import (
    ACTION,
    INSERT,
    IS_WRITTEN,
    MATCH_KEY,
    UPDATE,
    MergeCounts,
)
from dimwright.operators.numbering import number_rows
from dimwright.plans.warehouse import Warehouse
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import materialize, scratch_scope

BACKFILL = "backfill"

_DAILY_WINDOW = f"PARTITION BY {MATCH_KEY} ORDER BY day"


class _OpenDay(NamedTuple):
    """The last loaded day, which may still receive late-arriving rows."""

    day: str
    checksum: list[int]
    """Cumulative checksum of the feed through the end of that day."""
    undo_folder: str
    """Folder with every key written that day and its previous row, if any."""


def compute_daily_actions(
    dimension_df: DataFrame, feed_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Compute the nightly merge action for each key and ``day`` with a newer version.

    The merges need not run sequentially. After any merge, the stored row compares equal to the
    incoming version, whether or not it was updated. A version therefore causes an update if and
    only if it differs from the previous version, or from the stored row if it is the first.

    Versions are deduplicated by key and day before the shuffle, so each window holds at most one
    row per day, even for hot keys.
    """
    order_cols = [spec.modified_stamp, "change_id"]
    row_struct = f"struct({', '.join([spec.business_key, *spec.copied])})"
    version_struct = f"struct({', '.join(order_cols)})"
    incoming_df = (
        get_latest_rows(
            feed_df.withColumn(MATCH_KEY, spec.match_key()),
            [MATCH_KEY, "day"],
            order_cols,
        )
        .selectExpr(
            MATCH_KEY,
            "day",
            f"{row_struct} AS incoming",
            f"{version_struct} AS version",
        )
        .withColumn("newest", F.expr(f"max(version) OVER ({_DAILY_WINDOW})"))
        .filter("version = newest")
    )
    existing_df = merge.with_validated_match_key(dimension_df, spec).selectExpr(
        MATCH_KEY, spec.surrogate_key, f"{row_struct} AS held"
    )
    first_key = f"first({merge.incoming(spec.business_key)}) OVER ({_DAILY_WINDOW})"
    return (
        incoming_df.join(existing_df, MATCH_KEY, "left")
        .withColumn(
            "stored", F.expr(f"coalesce(lag(incoming) OVER ({_DAILY_WINDOW}), held)")
        )
        .selectExpr(
            MATCH_KEY,
            "day",
            f"{merge.merge_action(spec)} AS {ACTION}",
            spec.surrogate_key,
            f"coalesce(held.{spec.business_key}, {first_key}) AS {spec.business_key}",
            "incoming",
        )
    )


def _build_dimension_rows(
    upserts_df: DataFrame, published_df: DataFrame, spec: DimensionSpec, max_key: int
) -> DataFrame:
    """Convert each upsert to a dimension row with its surrogate key and ``day``.

    Published surrogate keys are preserved. New keys are assigned in day order.
    """
    surrogate_key = spec.surrogate_key
    inserts_df = materialize(
        upserts_df.filter(col(ACTION) == INSERT)
        .select(MATCH_KEY, "day")
        .join(
            published_df.selectExpr(MATCH_KEY, f"{surrogate_key} AS new_key"),
            MATCH_KEY,
            "left",
        )
    )
    generated_keys_df, _ = number_rows(
        inserts_df.filter("new_key IS NULL"), ["day", MATCH_KEY], "new_key", max_key
    )
    new_keys_df = generated_keys_df.unionByName(
        inserts_df.filter("new_key IS NOT NULL")
    ).drop("day")
    timestamped_df = upserts_df.join(new_keys_df, MATCH_KEY, "left").selectExpr(
        MATCH_KEY,
        "day",
        f"coalesce({surrogate_key}, new_key) AS {surrogate_key}",
        spec.business_key,
        *map(merge.incoming, spec.copied),
        f"CAST(day + 1 AS TIMESTAMP_NTZ) AS {spec.load_stamp}",
    )
    return merge.with_derived(timestamped_df, spec, spec.load_stamp)


def _upsert_latest_rows(updates_df: DataFrame, base_df: DataFrame) -> DataFrame:
    """Return the latest row per key by ``day``, falling back to its row in ``base_df``."""
    return get_latest_rows(
        updates_df.unionByName(base_df, allowMissingColumns=True), [MATCH_KEY], ["day"]
    )


def _cumulative_checksums(feed_df: DataFrame) -> dict[date, list[int]]:
    """Return the feed's cumulative checksum at the end of each day, in date order."""
    daily_df = feed_df.groupBy("day").agg(count("*"), bit_xor(xxhash64("change_id")))
    checksums, running_count, running_hash = {}, 0, 0
    for day, day_count, day_hash in sorted(daily_df.collect()):
        running_count, running_hash = checksums[day] = [
            running_count + day_count,
            running_hash ^ day_hash,
        ]
    return checksums


def _days_to_load(
    checksums: dict[date, list[int]], open_day: _OpenDay | None
) -> list[date]:
    """Return the days after the open day, plus the open day itself if its checksum changed."""
    return [
        day
        for day, checksum in checksums.items()
        if not open_day
        or str(day) > open_day.day
        or (str(day) == open_day.day and checksum != open_day.checksum)
    ]


def _get_rollback_rows(
    warehouse: Warehouse, published_df: DataFrame, open_day: _OpenDay
) -> DataFrame:
    """Return the rows to restore before reloading the open day, excluding keys written since."""
    load_timestamp = (
        f"CAST({literal(date.fromisoformat(open_day.day))} + 1 AS TIMESTAMP_NTZ)"
    )
    unmodified_df = published_df.filter(
        f"{warehouse.spec.load_stamp} = {load_timestamp}"
    )
    undo_df = warehouse.spark.read.schema(published_df.schema).parquet(
        warehouse.path(open_day.undo_folder)
    )
    return undo_df.join(unmodified_df, MATCH_KEY, "left_semi")


def _counts_by_day(upserts_df: DataFrame, days: list[date]) -> dict[date, MergeCounts]:
    """Return merge counts for each day, including days with no changes."""
    count_exprs = (expr.alias(name) for name, expr in merge.action_counts().items())
    daily_counts = {
        day: MergeCounts(*counts)
        for day, *counts in upserts_df.groupBy("day").agg(*count_exprs).collect()
    }
    return {day: daily_counts.get(day, MergeCounts(0, 0)) for day in days}


def run_backfill(
    warehouse: Warehouse, feed_df: DataFrame, through: date | None = None
) -> dict[date, MergeCounts]:
    """Backfill the dimension as if one load had run per feed day, and return daily merge counts.

    ``feed_df`` has the source columns plus ``change_id`` and ``sent_at``. Each day's load runs at
    the following midnight and takes the latest version of each key among all rows sent until then.

    Later calls resume after the last loaded day. That day stays open: if late rows arrive for it,
    it is rolled back and reloaded without changing any surrogate key already assigned.
    """
    table = warehouse.dimension
    spec = warehouse.spec
    spark = warehouse.spark
    log = warehouse.journal.new_run()
    with log.step(BACKFILL, "Replay Nightly Loads"), scratch_scope(spark):
        feed_df = feed_df.withColumn("day", col("sent_at").cast("date"))
        feed_df = feed_df.filter(f"day <= {literal(through or date.max)}")
        base_version = table.current()
        checksums = _cumulative_checksums(feed_df)
        open_day = (
            _OpenDay(*base_version.marks["open_day"])
            if "open_day" in base_version.marks
            else None
        )
        if not (days := _days_to_load(checksums, open_day)):
            return {}

        base_df = published_df = table.keyed(base_version)
        restored_df = published_df.limit(0)
        if open_day and str(days[0]) == open_day.day:
            rollback_df = materialize(
                _get_rollback_rows(warehouse, published_df, open_day)
            )
            restored_df = rollback_df.filter(isnotnull(spec.business_key))
            base_df = published_df.join(
                rollback_df, MATCH_KEY, "left_anti"
            ).unionByName(restored_df)

        # Keep rows from closed days so that late-arriving older versions are not loaded over them.
        pending_df = feed_df.withColumn(
            "day", F.expr(f"greatest(day, {literal(days[0])})")
        )
        upserts_df = materialize(
            compute_daily_actions(base_df, pending_df, spec).filter(IS_WRITTEN)
        )
        max_key = table.highest_key(base_version)
        daily_counts = _counts_by_day(upserts_df, days)
        daily_rows_df = _build_dimension_rows(upserts_df, published_df, spec, max_key)
        action_expr = (
            f"IF({spec.surrogate_key} > {max_key}, '{INSERT}', '{UPDATE}') AS {ACTION}"
        )
        changes_df = _upsert_latest_rows(daily_rows_df, restored_df).selectExpr(
            action_expr, *spec.target.names
        )

        is_last_day = col("day") == lit(days[-1])
        last_day_keys_df = upserts_df.filter(is_last_day).select(MATCH_KEY)
        undo_df = _upsert_latest_rows(
            daily_rows_df.filter(~is_last_day).join(
                last_day_keys_df, MATCH_KEY, "left_semi"
            ),
            last_day_keys_df.join(base_df, MATCH_KEY, "left"),
        )
        with HadoopFolder(
            spark, warehouse.path(f"{spec.target.name}_undo")
        ).new_subfolder() as folder:
            undo_df.drop("day").write.parquet(folder)
        new_open_day = _OpenDay(
            str(days[-1]), checksums[days[-1]], folder.removeprefix(warehouse.path(""))
        )
        table.apply(changes_df, base_version, open_day=new_open_day)
        log.note(
            LOAD,
            {
                f"{day} {counts.label}": counts.total
                for day, counts in daily_counts.items()
            },
        )
    return daily_counts
