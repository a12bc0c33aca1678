from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from dimwright.functions.parsing import parse
from dimwright.functions.sql import literal
from dimwright.functions.temporal import second_boundaries, time_text
from dimwright.functions.text import longer_than, normalize_text, value_pattern
from dimwright.model.customer import CUSTOMER
from dimwright.model.schema import AMOUNT, DATE, FLAG, INT, TIME
from tests.support import make_df_from_tuples


def evaluate(spark, expression: str, schema: str, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in make_df_from_tuples(spark, schema, rows)
        .selectExpr(expression)
        .collect()
    ]


def check(spark, expression: str, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, cases), strict=True))
        == cases
    )


def test_full_name_trims_only_after_concatenation(spark):
    cases = {
        (None, None): "",
        ("A", None): "A",
        (None, "B"): "B",
        ("", "B"): "B",
        (" A ", " B "): "A   B",
        ("\tA", "B"): "\tA B",
    }
    check(
        spark,
        CUSTOMER.derived["full_name"].sql(),
        "first_name string, last_name string",
        cases,
    )


@pytest.mark.parametrize(
    ("today", "cases"),
    [
        (
            datetime(2023, 2, 28),
            {
                None: None,
                date(2023, 3, 1): None,
                date(2023, 2, 28): 0,
                date(2000, 2, 28): 23,
                date(2000, 2, 29): 23,
                date(2000, 3, 1): 22,
                date(1, 1, 1): 2022,
            },
        ),
        (datetime(2024, 2, 28, 23, 59), {date(2000, 2, 29): 23}),
        (datetime(2024, 2, 29), {date(2000, 2, 29): 24}),
    ],
)
def test_age_counts_completed_years(spark, today, cases):
    check(spark, CUSTOMER.derived["age"].sql(today), "date_of_birth date", cases)


def test_age_requires_as_of_date():
    with pytest.raises(ValueError, match="as_of"):
        CUSTOMER.derived["age"].sql()


@pytest.mark.parametrize(
    ("name", "limits", "labels"),
    [
        (
            "income_category",
            [30_000, 75_000, 150_000],
            ["Low", "Medium", "High", "Very High"],
        ),
        (
            "customer_segment",
            [1_000, 10_000, 50_000],
            ["Bronze", "Silver", "Gold", "Platinum"],
        ),
    ],
)
def test_band_lower_bounds_are_inclusive(spark, name, limits, labels):
    rule = CUSTOMER.derived[name]
    cases = {None: "Unknown", Decimal(-1): labels[0]}
    for i, threshold in enumerate(limits):
        cases |= {
            threshold - Decimal("0.01"): labels[i],
            Decimal(threshold): labels[i + 1],
        }
    check(spark, rule.sql(), f"{rule.inputs[0]} decimal(18,2)", cases)


def test_active_flag_ignores_case_and_trailing_spaces(spark):
    cases = dict.fromkeys(["active", "ACTIVE", "Active  "], True)
    cases |= dict.fromkeys([" Active", "Active\t", "Inactive", "", None], False)
    check(spark, CUSTOMER.derived["is_active"].sql(), "account_status string", cases)


def test_normalize_text_preserves_accents_and_trims_only_trailing_spaces(spark):
    cases = {"ÉCOLE  ": "école", " A": " a", "A\xa0": "a\xa0", "БОР": "бор"}
    check(spark, normalize_text("text"), "text string", cases)


def test_length_limits_count_utf16_code_units(spark):
    cases = {"abcd": False, "abcd ": True, "éééé": False, "𠮷𠮷": False, "𠮷𠮷a": True}
    check(spark, longer_than("text", 4), "text string", cases)


def test_value_pattern_replaces_ascii_only(spark):
    check(
        spark,
        value_pattern("text"),
        "text string",
        {"Ab-12 é𠮷٣": "Aa-99 é𠮷٣", "": ""},
    )


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            DATE,
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-29",
                "0000-01-01",
                "1996",
                "1984-6-3",
                "2024-01-01\n",
                "２024-01-01",
                " ",
            ],
        ),
        (
            TIME,
            {"2026-03-08 02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000)},
            [
                "2026-01-01",
                "2026-01-01 24:00:00",
                "2026-01-01T01:00:00",
                "2026-01-01 01:00:60",
            ],
        ),
        (
            AMOUNT,
            {
                "29999.995": Decimal("30000.00"),
                "-12.345": Decimal("-12.35"),
                "+" + "0" * 50 + "7": Decimal(7),
                "0.004" + "9" * 50: Decimal(0),
                "9999999999999999.994": Decimal("9999999999999999.99"),
            },
            [
                "9999999999999999.995",
                "9" * 60,
                "4.2e4",
                ".5",
                "5.",
                "1,5",
                "NaN",
                "\t1",
            ],
        ),
        (INT, {"-7": -7}, ["1.0", "3000000000"]),
        (FLAG, {"TRUE": True, "0": False}, ["yes"]),
    ],
)
def test_parse_enforces_strict_format_per_type(spark, data_type, accepted, refused):
    check(
        spark,
        parse("text", data_type),
        "text string",
        accepted | dict.fromkeys(refused),
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_time = datetime(2026, 3, 8, 2, 30)
    check(
        spark,
        time_text("time"),
        "time timestamp_ntz",
        {gap_time: "2026-03-08 02:30:00.000000"},
    )
    cases = {
        (datetime(2026, 3, 8, 1, 59, 59, 900_000), gap_time): 1801,
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100),
        ): 1,
        (gap_time, datetime(2026, 3, 8, 2, 29, 59, 999_999)): -1,
        (gap_time, None): None,
    }
    check(spark, second_boundaries("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_sql_literals_round_trip(spark):
    values = [
        "it's \\n\n \\' ${spark.app.name}",
        -1.5e-7,
        3,
        True,
        [1, 2],
        datetime(1, 1, 1),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
