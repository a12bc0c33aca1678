from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from dimwright.model.customer import CUSTOMER, DIM_CUSTOMER, SOURCE_CUSTOMER
from dimwright.model.dimension import ComparisonMode
from dimwright.operators import changes, merge
from tests.plain_merge import build_dimension_row, normalize_value, reference_merge
from tests.support import assert_rows_equal, index_by_key, make_df

EARLIER = datetime(2020, 6, 1)
NOW = datetime(2026, 2, 28)

# Synthetic customer record.
BASE_CUSTOMER = {
    "first_name": "Pat",
    "phone": "555-0100",
    "city": "Ås",
    "postal_code": "1000",
    "date_of_birth": date(1990, 1, 1),
}
CHANGE_CASES = {
    "tracked": ({"phone": "555-0199"}, "UPDATE"),
    "tracked+untracked": ({"phone": "555-0199", "postal_code": "2000"}, "UPDATE"),
    "accent": ({"city": "As"}, "UPDATE"),
    "leading space": ({"city": " Ås"}, "UPDATE"),
    "value to null": ({"city": None}, "UPDATE"),
    "untracked": (
        {"postal_code": "2000", "date_of_birth": date(1991, 1, 1)},
        "UNCHANGED",
    ),
    "case, padding": ({"city": "åS  "}, "UNCHANGED"),
    "null to blank": ({"email": " ", "annual_income": Decimal(0)}, "UNCHANGED"),
    "same": ({}, "UNCHANGED"),
}


@pytest.fixture(scope="module")
def sides(spark):
    ids = [*CHANGE_CASES, "Respelled", "gone"]
    dimension_rows = [
        build_dimension_row(
            10 * n, {**BASE_CUSTOMER, "customer_id": customer_id}, EARLIER
        )
        for n, customer_id in enumerate(ids)
    ]
    source_rows = [
        {**BASE_CUSTOMER, **overrides, "customer_id": name}
        for name, (overrides, _) in CHANGE_CASES.items()
    ]
    source_rows += [{"customer_id": name} for name in ("RESPELLED ", "New b", "new a")]
    return make_df(spark, DIM_CUSTOMER, dimension_rows), make_df(
        spark, SOURCE_CUSTOMER, source_rows
    )


@pytest.fixture(scope="module")
def after(sides):
    return index_by_key(merge.scd1_merge(*sides, CUSTOMER, NOW), "customer_id")


@pytest.mark.parametrize("name", CHANGE_CASES)
def test_updates_only_when_normalized_tracked_value_changes(after, name):
    assert after[name]["merge_action"] == CHANGE_CASES[name][1]


def test_update_writes_untracked_and_derived_columns(after):
    row = after["tracked+untracked"]
    assert (row["postal_code"], row["age"], row["load_date"]) == ("2000", 36, NOW)


@pytest.mark.parametrize(
    "name", ["untracked", "null to blank", "case, padding", "gone"]
)
def test_unmodified_rows_preserve_stored_values_including_stale_age(after, name):
    original_row = build_dimension_row(
        after[name]["customer_key"], {**BASE_CUSTOMER, "customer_id": name}, EARLIER
    )
    assert original_row.items() <= after[name].items()


def test_update_preserves_surrogate_and_business_keys(after):
    row = after["Respelled"]
    assert (row["merge_action"], row["customer_key"]) == ("UPDATE", 90)


def test_new_surrogate_keys_continue_from_max_in_normalized_id_order(after):
    assert [after[name]["customer_key"] for name in ("gone", "new a", "New b")] == [
        100,
        101,
        102,
    ]


def test_union_of_inserted_updated_and_unmodified_rows_matches_merge(sides):
    union_df = (
        merge.inserted_rows(*sides, CUSTOMER, NOW)
        .union(merge.updated_rows(*sides, CUSTOMER, NOW))
        .union(merge.unmodified_rows(*sides, CUSTOMER))
    )
    assert_rows_equal(
        union_df, merge.scd1_merge(*sides, CUSTOMER, NOW).drop("merge_action").collect()
    )


def test_counts_by_comparison_match_separate_merges(sides):
    counts = index_by_key(changes.counts_by_comparison(*sides, CUSTOMER), "comparison")
    specs = {
        "default": CUSTOMER,
        "case_sensitive": replace(CUSTOMER, case_sensitive=True),
        "strict": CUSTOMER.comparing(ComparisonMode.STRICT),
    }
    for name, row in counts.items():
        actions_df = merge.merge_actions(*sides, specs[name])
        assert_rows_equal(
            actions_df.groupBy("merge_action").count(),
            [("INSERT", row["inserts"]), ("UPDATE", row["updates"])],
        )
    assert counts["case_sensitive"]["step_name"] == "Inserts: 3, Updates: 6"


def test_empty_source_yields_zero_counts(sides):
    dimension_df, source_df = sides
    counts_df = changes.counts_by_comparison(dimension_df, source_df.limit(0), CUSTOMER)
    assert_rows_equal(counts_df.select("step_name"), [("Inserts: 0, Updates: 0",)] * 3)


@pytest.mark.parametrize("ids", [["a", "A "], [None]])
def test_duplicate_or_null_business_key_fails_merge(spark, sides, ids):
    source_df = make_df(
        spark, SOURCE_CUSTOMER, [{"customer_id": value} for value in ids]
    )
    with pytest.raises(PySparkException, match="null or repeated"):
        merge.classify_changes(sides[0], source_df, CUSTOMER).count()


def test_spec_rejects_unknown_columns():
    with pytest.raises(ValueError, match="shoe_size"):
        replace(CUSTOMER, tracked=("shoe_size",))


_text_strategy = st.sampled_from([None, "", " ", "x", "X ", " x", "é", "É"])
_extract_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "customer_id": st.text("aAbé𠮷 ", max_size=2),
            "first_name": _text_strategy,
            "postal_code": _text_strategy,
            "annual_income": st.sampled_from([None, Decimal(0), Decimal(75_000)]),
            "date_of_birth": st.none() | st.dates(),
        }
    ),
    max_size=15,
    unique_by=lambda row: normalize_value(row["customer_id"]),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    first=_extract_strategy,
    second=_extract_strategy,
    strict=st.booleans(),
    partitions=st.integers(1, 5),
)
def test_merge_matches_python_reference_and_is_idempotent(
    spark, first, second, strict, partitions
):
    spec = CUSTOMER.comparing(
        ComparisonMode.STRICT if strict else ComparisonMode.DEFAULT
    )
    dimension_rows = reference_merge([], first, EARLIER)
    source_df = make_df(spark, SOURCE_CUSTOMER, second).repartition(partitions)
    merged_df = merge.scd1_merge(
        make_df(spark, DIM_CUSTOMER, dimension_rows), source_df, spec, NOW
    )
    expected = reference_merge(dimension_rows, second, NOW, strict)
    assert_rows_equal(merged_df.drop("merge_action"), expected)
    assert merge.merge_actions(
        make_df(spark, DIM_CUSTOMER, expected), source_df, spec
    ).isEmpty()
