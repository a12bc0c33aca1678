"""Pure-Python reference implementation of the customer merge, used to verify the Spark jobs."""

from __future__ import annotations

import calendar
from bisect import bisect_right
from datetime import datetime, timedelta

from dimwright.operators.duckdb_sql import COPIED, DIMENSION_COLUMNS, TRACKED_COLUMNS


def normalize_value(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def _age(birth_date, now: datetime):
    if birth_date is None or birth_date > now.date():
        return None
    birthday = (
        birth_date.month,
        min(birth_date.day, calendar.monthrange(now.year, birth_date.month)[1]),
    )
    return now.year - birth_date.year - (birthday > (now.month, now.day))


def _band(amount, thresholds, labels):
    return (
        "Unknown"
        if amount is None
        else labels.split(",")[bisect_right(thresholds, amount)]
    )


def build_dimension_row(key: int, source: dict, now: datetime) -> dict:
    get = source.get
    names = (name for name in (get("first_name"), get("last_name")) if name is not None)
    derived_values = {
        "customer_key": key,
        "full_name": " ".join(names).strip(" "),
        "age": _age(get("date_of_birth"), now),
        "income_category": _band(
            get("annual_income"), [30_000, 75_000, 150_000], "Low,Medium,High,Very High"
        ),
        "customer_segment": _band(
            get("total_purchase_amount"),
            [1_000, 10_000, 50_000],
            "Bronze,Silver,Gold,Platinum",
        ),
        "is_active": normalize_value(get("account_status")) == "active",
        "load_date": now,
    }
    return {name: derived_values.get(name, get(name)) for name in DIMENSION_COLUMNS}


def reference_merge(
    dimension: list[dict], source: list[dict], now: datetime, strict=False
) -> list[dict]:
    rows_by_id = {normalize_value(row["customer_id"]): row for row in dimension}
    max_key = max((row["customer_key"] for row in dimension), default=0)
    for incoming in sorted(source, key=lambda row: normalize_value(row["customer_id"])):
        existing = rows_by_id.get(normalize_value(incoming["customer_id"]))
        if existing is None:
            max_key += 1
            rows_by_id[normalize_value(incoming["customer_id"])] = build_dimension_row(
                max_key, incoming, now
            )
            continue
        if strict:
            changed = any(existing[name] != incoming.get(name) for name in COPIED)
        else:
            changed = any(
                (normalize_value(existing[name]) or None)
                != (normalize_value(incoming.get(name)) or None)
                for name in TRACKED_COLUMNS
            )
        if changed:
            updated = {**incoming, "customer_id": existing["customer_id"]}
            rows_by_id[normalize_value(incoming["customer_id"])] = build_dimension_row(
                existing["customer_key"], updated, now
            )
    return list(rows_by_id.values())


def simulate_nightly_loads(
    dimension: list[dict], feed: list[dict]
) -> tuple[list[dict], dict]:
    """Run one merge per feed day; return the final dimension and daily (insert, update) counts."""
    versions = sorted(
        feed,
        key=lambda row: (
            row.get("last_modified_date") or datetime.min,
            row["change_id"],
        ),
    )
    daily_counts = {}
    for day in sorted({row["sent_at"].date() for row in feed}):
        latest_by_id = {
            normalize_value(row["customer_id"]): row
            for row in versions
            if row["sent_at"].date() <= day
        }
        midnight = datetime.combine(day + timedelta(days=1), datetime.min.time())
        previous, dimension = dimension, reference_merge(
            dimension, list(latest_by_id.values()), midnight
        )
        update_count = sum(old is not new for old, new in zip(previous, dimension))
        daily_counts[day] = (len(dimension) - len(previous), update_count)
    return dimension, daily_counts
