"""Helpers for rendering SQL literals and combining expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

Sql = str
"""A Spark SQL expression string, such as a column name."""

# Spark substitutes ${name} with a config value or environment variable, even inside quotes.
_NEEDS_ESCAPE = re.compile(r"[\\']|(?<=\$)\{")


def literal(value: object) -> Sql:
    """Render a Python value as SQL. Datetimes become TIMESTAMP_NTZ; lists and tuples, arrays."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + _NEEDS_ESCAPE.sub(r"\\\g<0>", value) + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL '{value.total_seconds():f}' SECOND"
        case float():
            return f"{value!r}D"
        case list() | tuple():
            return array(map(literal, value))
        case _:
            return str(value)


def array(items: Iterable[Sql]) -> Sql:
    return f"array({', '.join(items)})"


def record(**fields: Sql) -> Sql:
    """Build a struct with the given fields."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def explode_structs(structs: Iterable[Sql]) -> Sql:
    """Build a generator expression that expands each input row into one row per struct."""
    return f"inline({array(structs)})"


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with OR. The result is false, never null, if none is true."""
    return (
        f"coalesce({' OR '.join(f'({cond})' for cond in conditions) or 'false'}, false)"
    )


def values_where(pairs: Iterable[tuple[Sql, Sql]]) -> Sql:
    """Build an array of the values whose condition is true, from (value, condition) pairs."""
    return (
        f"concat({', '.join(f'IF({cond}, array({v}), array())' for v, cond in pairs)})"
    )


def names_where(conditions: Mapping[str, Sql]) -> Sql:
    """Build an array of the names whose condition is true, preserving input order."""
    return values_where((literal(name), cond) for name, cond in conditions.items())


def map_lookup(key: Sql, mapping: Mapping[object, object]) -> Sql:
    """Build a CASE expression that looks up ``key`` in a small mapping; null if not found."""
    cases = " ".join(
        f"WHEN {literal(k)} THEN {literal(value)}" for k, value in mapping.items()
    )
    return f"CASE {key} {cases} END" if mapping else "NULL"
