"""Tests for running model-generated validation SQL. All queries, even malicious ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import cycle

import pytest

from dimwright.documents import queries, stated_checks
from dimwright.model.customer import SOURCE_CUSTOMER
from dimwright.model.uploads import WAREHOUSE_DOCUMENTS
from tests.support import make_df, read_stored_rows, make_df_from_tuples

NOW = datetime(2026, 2, 28)
STATED_CHECK_CASES = [
    ("SELECT COUNT(*) FROM dbo.People WHERE LastName IS NULL", 0, "failed", 1),
    (
        "select count(1) as n -- don't delete\nfrom [dbo].[People];",
        " 3.00",
        "passed",
        3,
    ),
    ("SELECT COUNT(*) - COUNT(DISTINCT [Id]) FROM People", "1", "passed", 1),
    (
        "SELECT COUNT(*) FROM people WHERE ISNULL(last_name, N'') IN ('','O''HARA ')",
        2,
        "passed",
        2,
    ),
    (
        "SELECT COUNT(*) FROM people WHERE born > GETDATE() AND is_active = 1",
        0,
        "failed",
        1,
    ),
    (
        "SELECT id FROM people WHERE last_name LIKE 'l_E' OR last_name LIKE '%;--'",
        2,
        "passed",
        2,
    ),
    (
        "SELECT id, COUNT(*) FROM people GROUP BY id HAVING COUNT(*) > 1",
        "No rows",
        "failed",
        None,
    ),
    (
        "SELECT * FROM people a JOIN dbo.People b ON a.id = b.ID",
        "5 rows",
        "passed",
        None,
    ),
    (
        "WITH p AS (SELECT id FROM people) SELECT 2 EXCEPT SELECT id FROM p",
        0,
        "passed",
        None,
    ),
    ("SELECT LEN('\\') + LEN('${env:HOME}')", 12, "passed", 12),
    ("SELECT MAX(Id) FROM People", "about two", "no_expectation", 2),
    (
        "SELECT COUNT(*) FROM People WHERE Id IN (SELECT Id FROM Secrets)",
        0,
        "unknown_table",
        None,
    ),
    (
        "WITH s AS (SELECT * FROM secrets) SELECT COUNT(*) FROM s",
        0,
        "unknown_table",
        None,
    ),
    (
        "SELECT id FROM secrets UNION (WITH secrets AS (SELECT 1) SELECT 1)",
        0,
        "error",
        None,
    ),
    ("SELECT COUNT(*) FROM People WHERE 1 / (Id - 1) > 0", 0, "error", None),
    ("SELECT COUNT(*) FROM People WHERE Height > 2", 0, "error", None),
    ("SELECT COUNT(*) FROM People WHERE Id Id", 0, "invalid", None),
    ("SELECT * FROM text.`/etc/hosts`", 0, "invalid", None),
    ("SET spark.sql.shuffle.partitions = 1", 0, "invalid", None),
    (
        "SELECT java_method /**/ ('java.lang.System', 'getenv')",
        0,
        "unknown_function",
        None,
    ),
    ("SELECT COUNT(*) FROM IDENTIFIER('secrets')", 0, "unknown_function", None),
    ("FROM people MAP id USING 'cat'", 0, "refused", None),
    ("SELECT COUNT(*) FROM People; DROP TABLE People", 0, "refused", None),
    ("SELECT COUNT(*) FROM people a, people b", 9, "refused", None),
    (" -- nothing", 0, "no_query", None),
    (None, 0, "no_query", None),
]


@pytest.fixture
def checks(spark):
    query_keys = cycle(["sql_query", "SQL Query / Validation", "sqlQuery"])
    records = [
        {next(query_keys): sql, "Expected Result": expected}
        for sql, expected, _, _ in STATED_CHECK_CASES
    ]
    body = json.dumps({"data": {}, "health_checks": [*records, "and so on"]})
    documents = [
        {"document_id": n, "body": text}
        for n, text in enumerate([body, body[:-1], None])
    ]
    return stated_checks.extract_documented_checks(
        make_df(spark, WAREHOUSE_DOCUMENTS, documents)
    )


def test_each_documented_check_returns_expected_outcome(spark, checks):
    spark.range(7).createOrReplaceTempView("secrets")
    people_df = make_df_from_tuples(
        spark,
        "id int, last_name string, born date, is_active boolean",
        [
            (1, "O'Hara", None, True),
            (1, None, date(2030, 1, 1), True),
            (2, "Lee ", None, False),
        ],
    )
    results = (
        stated_checks.run_checks(checks, {"people": people_df}, NOW)
        .orderBy("row_no")
        .collect()
    )
    assert [(row.sql_query, row.outcome, row.observed) for row in results] == [
        (sql, outcome, observed) for sql, _, outcome, observed in STATED_CHECK_CASES
    ]
    assert spark.catalog.dropTempView("secrets") and not spark.catalog.listTables()


def test_run_checks_accepts_empty_input_and_enforces_query_limit(checks):
    assert stated_checks.run_checks(checks.limit(0), {}, NOW).collect() == []
    with pytest.raises(ValueError, match="more than 5"):
        stated_checks.run_checks(checks, {}, NOW, max_queries=5)


def test_documented_checks_use_same_string_comparison_as_load(spark, data_dir):
    results = queries.run_documented_checks(spark, data_dir).collect()
    valid_statuses = ("active", "inactive", "closed", "suspended")
    statuses = (
        row["account_status"] for row in read_stored_rows(data_dir, SOURCE_CUSTOMER)
    )
    invalid_count = sum(
        s is not None and s.rstrip(" ").lower() not in valid_statuses for s in statuses
    )
    status_results = (
        row for row in results if "account_status NOT IN" in (row.sql_query or "")
    )
    assert {row.observed for row in status_results} == {invalid_count}
    errored_queries = {row.sql_query for row in results if row.outcome == "error"}
    assert all(
        "TaxNumber" in query or "MiddleName" in query for query in errored_queries
    )
