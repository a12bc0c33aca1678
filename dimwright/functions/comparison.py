"""Key normalization and null-safe comparison expressions."""

from __future__ import annotations

from pyspark.sql.types import DataType, NumericType, StringType

from dimwright.functions.sql import Sql
from dimwright.functions.text import normalize_text


def normalize_key(value: Sql, data_type: DataType, case_sensitive: bool = False) -> Sql:
    """Normalize a key for matching. Strings are right-trimmed and, by default, lowercased."""
    if not isinstance(data_type, StringType):
        return value
    return f"rtrim({value})" if case_sensitive else normalize_text(value)


def differs_exactly(old: Sql, new: Sql) -> Sql:
    """Build a null-safe inequality predicate; null equals only null."""
    return f"({old} IS DISTINCT FROM {new})"


def differs_normalized(
    old: Sql, new: Sql, data_type: DataType, case_sensitive: bool = False
) -> Sql:
    """Check whether two values differ after key normalization, treating null as '' or 0."""
    if not isinstance(data_type, (StringType, NumericType)):
        return differs_exactly(old, new)
    default = "''" if isinstance(data_type, StringType) else "0"
    old_normalized, new_normalized = (
        normalize_key(f"coalesce({value}, {default})", data_type, case_sensitive)
        for value in (old, new)
    )
    # Most values are unchanged, so short-circuit on the exact comparison to skip normalization.
    return f"({differs_exactly(old, new)} AND {old_normalized} <> {new_normalized})"
