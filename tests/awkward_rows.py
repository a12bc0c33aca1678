"""Synthetic, schema-valid edge case rows that tests add to the stored tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from dimwright.model import schema as types
from dimwright.model.control import CONNECTION_CONFIG, EXECUTION_LOG, LOG_EVENTS
from dimwright.model.customer import (
    CUSTOMER_FEED,
    CUSTOMER_LANDING,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.model.schema import TableSchema

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
"""A local time that does not exist in New York because of the daylight saving transition."""

EDGE_CASE_VALUES = {
    types.TEXT: [
        "",
        " ",
        "x",
        "X ",
        " x",
        "x\t",
        "x\n",
        "É",
        "￮",
        "𠮷",
        "active ",
        "a@b.c",
    ]
    + ["a@.b", "a@b..", "a@b.c\n", "(new)", "(none)", "Gold", "High"],
    types.DATE: [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 2, 29),
        date(2026, 2, 28),
        date.max,
    ],
    types.TIME: [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        DST_GAP_TIME,
        datetime(2025, 12, 31, 23),
    ],
    types.AMOUNT: [
        Decimal(text) for text in ("0", "-0.01", "9", "1000", "-9999999999999999.99")
    ],
    types.INT: [-1, 0, 9, 10, 30],
    types.BIGINT: [0, 1, 3, 7],
    types.FLAG: [True, False],
}
EDGE_CASE_IDS = [
    "",
    " a",
    "é",
    "e",
    "￮",
    "𠮷",
    "a\t",
    "o'k",
    *(f"z{number}" for number in range(120)),
]
RAW_STRING_VALUES = {
    "date_of_birth": [
        "2024-02-29 ",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "\t",
        "  ",
    ],
    "annual_income": ["-0.005", "+1", "1.", "1e3", "9999999999999999.994", " "],
    "last_modified_date": [
        str(DST_GAP_TIME),
        "2026-01-01 24:00:00",
        "2026-01-01 00:00:00.1234567",
    ],
    "gender": ["𠮷" * 5, "𠮷" * 5 + " "],
}
STEPS = [
    *[("master", "Pipeline Start")] * 4,
    *[("extract", "Start")] * 4,
    ("master", "Step 1: Extract"),
    ("master", None),
    ("Master", "Pipeline Start"),
    ("configure", "Step 1: Extract"),
    ("load", "Inserts: 9999999999, Updates: 00"),
    ("load", "Inserts: 0, Updates: 0"),
    ("load", "Inserts: 0, Updates: 0\n"),
    ("load", "Inserts: 12345678901, Updates: 1"),
]
MESSAGES = [
    None,
    "a failed: b_2 failed: 'x\n1' 22 'y",
    "é failed: 1",
    "x failed: ",
    "''٣'",
]


def generate_edge_case_rows(seed: int = 0) -> dict[TableSchema, list[dict]]:
    """Generate edge case rows for each table, with keys that do not collide with stored data."""
    rng = random.Random(seed)

    def make_row(schema: TableSchema, **overrides) -> dict:
        choices = {
            f.name: EDGE_CASE_VALUES[f.data_type] + [None] * (not f.required)
            for f in schema
        }
        return {
            name: overrides.get(name, rng.choice(values))
            for name, values in choices.items()
        }

    def pick_id_variant(customer_id: str) -> str:
        return rng.choice([customer_id, customer_id.upper(), customer_id + "  "])

    base_rows = {
        customer_id: make_row(SOURCE_CUSTOMER) for customer_id in EDGE_CASE_IDS
    }

    def make_customer(schema: TableSchema, customer_id: str, **overrides) -> dict:
        defaults = {
            name: value
            for name, value in base_rows[customer_id].items()
            if rng.random() < 0.93
        }
        return make_row(
            schema,
            **{**defaults, "customer_id": pick_id_variant(customer_id), **overrides},
        )

    def make_feed_row(number: int) -> dict:
        sent_at = DST_GAP_TIME + timedelta(hours=rng.choice([1, 2, 30, 50, 100]))
        modified_at = rng.choice([None, *EDGE_CASE_VALUES[types.TIME]])
        metadata = {
            "change_id": -number,
            "sent_at": sent_at,
            "last_modified_date": modified_at,
        }
        return make_customer(
            CUSTOMER_FEED,
            rng.choice(EDGE_CASE_IDS[:40] + EDGE_CASE_IDS[:1] * 20),
            **metadata,
        )

    def make_landing_row(number: int) -> dict:
        column = rng.choice(list(RAW_STRING_VALUES))
        return {
            "landing_id": -number,
            "batch_id": -rng.randrange(60),
            "customer_id": rng.choice(
                [None, *map(pick_id_variant, EDGE_CASE_IDS[:30])]
            ),
            column: rng.choice(RAW_STRING_VALUES[column]),
        }

    def make_log_row(schema: TableSchema, **overrides) -> dict:
        procedure_name, step_name = rng.choice(STEPS)
        return make_row(
            schema,
            job_id=rng.choice([-1, -1, -2]),
            config_id=rng.choice([1, -1, -99]),
            procedure_name=procedure_name,
            step_name=step_name,
            status=rng.choice(
                ["Success", "Success", "Success", "Failed", "Started", "failed"]
            ),
            error_message=rng.choice(MESSAGES),
            **overrides,
        )

    def sample(values: list) -> list:
        return rng.sample(values, len(values) * 4 // 5)

    feed = [make_feed_row(number) for number in range(1, 300)]
    event_keys = sample(
        [(log_id, seq) for log_id in range(-60, 0) for seq in (1, 2, 5)]
    )
    events = [
        make_log_row(LOG_EVENTS, log_id=log_id, seq=seq) for log_id, seq in event_keys
    ]
    return {
        SOURCE_CUSTOMER: [
            make_customer(SOURCE_CUSTOMER, id_) for id_ in sample(EDGE_CASE_IDS)
        ],
        STAGING_CUSTOMER: [
            make_customer(STAGING_CUSTOMER, id_) for id_ in sample(EDGE_CASE_IDS)
        ],
        DIM_CUSTOMER: [
            make_customer(DIM_CUSTOMER, id_, customer_key=-key)
            for key, id_ in enumerate(sample(EDGE_CASE_IDS))
        ],
        CUSTOMER_FEED: feed + sample(feed),
        CUSTOMER_LANDING: [make_landing_row(number) for number in range(1, 150)],
        CONNECTION_CONFIG: [
            make_row(
                CONNECTION_CONFIG,
                config_id=-n,
                connection_name=f" %s]{n} ",
                auth_type="sQL ",
            )
            for n in range(1, 30)
        ],
        EXECUTION_LOG: [
            make_log_row(EXECUTION_LOG, log_id=-n * n * 37) for n in range(1, 400)
        ],
        LOG_EVENTS: events + sample(events),
    }
