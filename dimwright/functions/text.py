"""String expressions that match the semantics of a case-insensitive relational database."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql.types import DataType, TimestampNTZType

from dimwright.functions.sql import Sql, literal
from dimwright.functions.temporal import time_text


def normalize_text(text: Sql) -> Sql:
    """Text in lower case and without trailing spaces. Accents, tabs and leading spaces count."""
    return f"lower(rtrim({text}))"


def normalized_in(text: Sql, values: Iterable[str]) -> Sql:
    """Build an IN predicate that ignores case and trailing spaces. Null input yields null."""
    in_list = ", ".join(literal(value.rstrip(" ").lower()) for value in values)
    return f"({normalize_text(text)} IN ({in_list}))"


def longer_than(text: Sql, limit: int) -> Sql:
    """Check whether text exceeds ``limit`` UTF-16 code units, as database length limits do."""
    # The UTF-8 byte count is an upper bound on UTF-16 code units, so most values skip encoding.
    return (
        f"(octet_length({text}) > {limit}"
        f" AND octet_length(encode({text}, 'UTF-16LE')) > {2 * limit})"
    )


def as_text(value: Sql, data_type: DataType) -> Sql:
    """Format a value for reports, e.g. 2026-01-05, 2026-01-05 09:30:00.000000, -12.50, 42, true."""
    if isinstance(data_type, TimestampNTZType):
        return time_text(value)
    return f"CAST({value} AS STRING)"


def value_pattern(text: Sql) -> Sql:
    """Build a format mask: ASCII digits become 9, uppercase letters A and lowercase letters a."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"translate({text}, '{characters}', '{'9' * 10}{'A' * 26}{'a' * 26}')"
