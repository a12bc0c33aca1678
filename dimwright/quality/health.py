"""Health report that evaluates multiple SQL checks in a single query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimwright.functions.sql import literal, explode_structs, record


@dataclass(frozen=True)
class Check:
    """A health check. ``rule`` is a SQL query returning a count that should equal ``expected``."""

    category: str
    name: str
    description: str
    rule: str
    severity: str
    frequency: str = "Every load"
    expected: int = 0


def health_report(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check, numbered in order, with its observed value and pass/fail result.

    Rules reference ``tables`` by name. They run as scalar subqueries of a single statement, so
    Spark executes them concurrently and merges simple aggregates over the same table into one
    scan. A failed check is reported as a row and does not raise an error.
    """
    results_sql = explode_structs(
        record(
            check_number=literal(check_number),
            check_category=literal(check.category),
            check_name=literal(check.name),
            check_description=literal(check.description),
            check_rule=literal(check.rule),
            expected=f"{check.expected}L",
            observed=f"CAST(({check.rule}) AS BIGINT)",
            severity=literal(check.severity),
            frequency=literal(check.frequency),
        )
        for check_number, check in enumerate(checks, start=1)
    )
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = results_sql.replace("{", "{{").replace("}", "}}")
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(f"WITH {ctes} SELECT {escaped_sql}", **tables).selectExpr(
        "* EXCEPT (severity, frequency)",
        "observed <=> expected AS passed",
        "severity",
        "frequency",
    )
