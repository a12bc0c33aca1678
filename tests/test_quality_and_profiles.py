from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from dimwright.model.control import EXECUTION_LOG
from dimwright.model.customer import (
    CUSTOMER_FEED,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.operators.skew import find_heavy_hitters
from dimwright.profiling import queries as profiling
from dimwright.profiling import sketches
from dimwright.quality import queries as quality
from dimwright.quality.customer_rules import health_checks
from dimwright.quality.duplicates import find_duplicate_groups
from dimwright.quality.health import Check, health_report
from tests import plain_graphs
from tests.plain_merge import build_dimension_row, normalize_value
from tests.support import (
    assert_rows_equal,
    make_df,
    read_stored_rows,
    make_df_from_tuples,
)

NOW = datetime(2026, 2, 28)


def get_health_check_results(spark, tables) -> list[bool]:
    dfs = {schema.name: make_df(spark, schema, rows) for schema, rows in tables.items()}
    return [row.passed for row in health_report(health_checks(NOW), dfs).collect()]


def test_all_health_checks_pass_on_valid_data(spark):
    customer = {"customer_id": "a", "date_of_birth": date(2000, 2, 29)}
    tables = {
        SOURCE_CUSTOMER: [customer],
        STAGING_CUSTOMER: [customer | {"customer_id": "A "}],
        DIM_CUSTOMER: [build_dimension_row(1, customer, NOW)],
        EXECUTION_LOG: [{"status": "Success"}],
    }
    assert get_health_check_results(spark, tables) == [True] * 12


def test_all_health_checks_fail_on_invalid_data(spark):
    # Synthetic corrupted row.
    invalid_row = {
        "customer_key": 1,
        "customer_id": "a",
        "age": 1,
        "date_of_birth": date(2026, 3, 1),
        "annual_income": Decimal(-1),
    }
    tables = {
        SOURCE_CUSTOMER: [],
        STAGING_CUSTOMER: [{"customer_id": "b"}],
        DIM_CUSTOMER: [invalid_row, invalid_row],
        EXECUTION_LOG: [{"status": "Failed"}, {"status": "Started"}],
    }
    assert get_health_check_results(spark, tables) == [False] * 12


def test_health_check_accepts_custom_sql(spark):
    rule = "SELECT count(*) FROM numbers WHERE string(id) RLIKE '^[0-9]{2}$'"
    check = Check("Format", "Two digits", "", rule, "Low", expected=90)
    report_df = health_report([check], {"numbers": spark.range(200)})
    assert_rows_equal(report_df.select("check_rule", "passed"), [(rule, True)])


def reference_duplicate_groups(accounts) -> list[tuple]:
    keys_by_contact = defaultdict(list)
    for account in accounts:
        email = (account.get("email") or "").strip(" ").lower()
        digits = re.sub("[^0-9]", "", account.get("phone") or "")
        for contact in [email] * ("@" in email) + [digits] * (len(digits) >= 7):
            keys_by_contact[contact].append(account["customer_key"])
    edges = [
        (keys[0], key)
        for keys in keys_by_contact.values()
        if len(keys) <= 20
        for key in keys
    ]
    group_by_key = {
        account["customer_key"]: account["customer_key"] for account in accounts
    }
    group_by_key.update(plain_graphs.connected_components(edges))
    group_sizes = Counter(group_by_key.values())
    return [
        (key, group_id, group_sizes[group_id]) for key, group_id in group_by_key.items()
    ]


def test_dimension_duplicate_groups_match_reference(spark, data_dir):
    expected = reference_duplicate_groups(read_stored_rows(data_dir, DIM_CUSTOMER))
    assert_rows_equal(quality.duplicate_customer_groups(spark, data_dir), expected)


def test_duplicate_matching_is_transitive_and_ignores_placeholders(spark):
    # Synthetic contact details.
    contacts = [
        {"email": f" {n // 2}@X ", "phone": f"555-0{(n + 1) // 2:03}"}
        for n in range(12)
    ]
    contacts += [{"email": "twenty@x"}] * 20 + [{"email": "more@x"}] * 21
    contacts += [{"email": "none", "phone": "123456"}] * 2
    accounts = [
        contact | {"customer_key": -key} for key, contact in enumerate(contacts)
    ]
    expected = reference_duplicate_groups(accounts)
    assert {size for _, _, size in expected} == {1, 12, 20}
    assert_rows_equal(
        find_duplicate_groups(make_df(spark, DIM_CUSTOMER, accounts)), expected
    )


def test_profiling_classifies_column_roles_and_mapping_types(spark, small_dir):
    role_counts_df = (
        profiling.profile_columns(spark, small_dir).groupBy("column_type").count()
    )
    single_column_roles = [("Surrogate Key", 1), ("Business Key", 1), ("System", 1)]
    assert_rows_equal(
        role_counts_df,
        [(None, 20), ("1:1 Mapping", 17), ("Transformed", 5), *single_column_roles],
    )
    mapping_counts_df = (
        profiling.profile_mapping(spark, small_dir).groupBy("mapping_type").count()
    )
    assert_rows_equal(
        mapping_counts_df,
        [("1:1 Direct", 18), ("Transformation", 5), ("System Generated", 2)],
    )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    feed_rows = read_stored_rows(data_dir, CUSTOMER_FEED)
    estimates = profiling.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == CUSTOMER_FEED.names
    for column, non_null_count, estimate in estimates:
        values = [row[column] for row in feed_rows if row[column] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = make_df_from_tuples(spark, "blank string, absent date", [("", None)] * 3)
    assert_rows_equal(
        sketches.approx_cardinality(df), [("blank", 3, 1), ("absent", 0, 0)]
    )


def assert_ranks_are_close(quantile_rows, values_by_group) -> None:
    assert len(quantile_rows) == 6 * len(values_by_group)
    for group, column, pct, count, amount in quantile_rows:
        values = sorted(values_by_group[group, column])
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        tolerance = 0.005 * count + 1
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def test_source_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in read_stored_rows(data_dir, SOURCE_CUSTOMER):
        for column in ("annual_income", "total_purchase_amount"):
            if row[column] is not None:
                values[normalize_value(row["country"] or ""), column].append(
                    row[column]
                )
    assert_ranks_are_close(
        profiling.approx_amount_quantiles(spark, data_dir).collect(), values
    )


def test_quantiles_preserve_precision_of_large_decimals(spark):
    rng = random.Random(1)
    cents = {
        "top": [10**18 - 1 - n for n in range(150)],
        "bottom": [1 - 10**18 + n for n in range(150)],
        "anywhere": [rng.randrange(1 - 10**18, 10**18) for _ in range(20_000)],
        "at a mantissa's end": [2**51 * 500 - 10**18 + n for n in range(-5, 5)],
    }
    values = {
        (group, "amount"): [Decimal(n) / 100 for n in cents[group]] for group in cents
    }
    rows = [
        (group, amount) for (group, _), amounts in values.items() for amount in amounts
    ]
    df = make_df_from_tuples(
        spark, "name string, amount decimal(18,2)", rows
    ).repartition(5)
    quantiles_df = sketches.approx_amount_quantiles(df, "name", ["amount"])
    assert_ranks_are_close(quantiles_df.collect(), values)


def test_heavy_hitter_threshold_is_inclusive(spark):
    key = expr("IF(id % 3 = 1, -1, IF(id % 300 = 0 AND id < 36000, -2, id))")
    heavy_hitters_df = find_heavy_hitters(spark.range(60_000), key.alias("key"), 0.002)
    assert_rows_equal(heavy_hitters_df, [(-1, 20_000, 60_000), (-2, 120, 60_000)])
