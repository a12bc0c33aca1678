"""Rules for derived columns.

Each rule pairs a SQL expression with its description. The load, the validation checks and the
mapping document share the same rule, so the documentation matches the executed logic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dimwright.functions.comparison import differs_exactly
from dimwright.functions.sql import Sql, literal
from dimwright.functions.text import normalized_in

AS_OF = ":as_of"
"""Placeholder for the evaluation date in a rule's expression."""


def _bind_as_of(expression: Sql, as_of: datetime | Sql) -> Sql:
    as_of_date = (
        f"CAST({as_of} AS DATE)" if isinstance(as_of, str) else literal(as_of.date())
    )
    return expression.replace(AS_OF, as_of_date)


@dataclass(frozen=True)
class Derivation:
    """A rule that derives a column from other columns in the same row.

    ``expression`` computes the value. ``cases`` labels the branch that applies to each row, for
    profiling. The ``as_of`` argument is either a datetime or the name of a timestamp column.
    """

    name: str
    inputs: tuple[str, ...]
    expression: Sql
    kind: str = "Expression"
    rule: str = ""
    null_handling: str = ""
    never_null: bool = False
    cases: Sql = "'any'"

    @property
    def goes_stale(self) -> bool:
        """Whether the derived value depends on the as-of date."""
        return AS_OF in self.expression

    def sql(self, as_of: datetime | Sql | None = None) -> Sql:
        """Return the rule as executable SQL, binding the as-of date if needed."""
        if not self.goes_stale:
            return self.expression
        if as_of is None:
            raise ValueError(f"{self.name} depends on the date, so as_of is needed")
        return _bind_as_of(self.expression, as_of)

    def column(self, as_of: datetime | Sql | None = None) -> Column:
        """Return the derived value as a Column."""
        return expr(self.sql(as_of))

    def case(self, as_of: datetime | Sql) -> Sql:
        """Return an expression that labels the rule branch applied to each row."""
        return _bind_as_of(self.cases, as_of)

    def mismatch(self, as_of: datetime | Sql) -> Sql:
        """Return a predicate for rows whose stored value differs from the recomputed value."""
        return differs_exactly(self.name, f"({self.sql(as_of)})")


def joined_name(name: str, first_col: str, last_col: str) -> Derivation:
    """Concatenate two name columns with a space. Only the result is trimmed, not each part."""
    return Derivation(
        name,
        (first_col, last_col),
        f"trim(concat_ws(' ', {first_col}, {last_col}))",
        kind="Concatenation",
        rule=f"{first_col} and {last_col} with one space between, outer spaces trimmed",
        null_handling="A null part is left out; two null parts give empty text",
        never_null=True,
        cases=f"nvl2({first_col}, nvl2({last_col}, 'both', 'first_only'),"
        f" nvl2({last_col}, 'last_only', 'neither'))",
    )


def completed_years(name: str, date_col: str) -> Derivation:
    """Derive whole years since a date. 29 February maps to 28 February in non-leap years."""
    year_diff = f"(year({AS_OF}) - year({date_col}))"
    return Derivation(
        name,
        (date_col,),
        f"CASE WHEN {date_col} <= {AS_OF}"
        f" THEN {year_diff} - IF(add_months({date_col}, 12 * {year_diff}) > {AS_OF}, 1, 0) END",
        kind="Date arithmetic",
        rule=f"Years completed since {date_col} on the day of the load",
        null_handling="A null or future date gives null",
        cases=f"CASE WHEN {date_col} IS NULL THEN 'null' WHEN {date_col} > {AS_OF} THEN 'future'"
        f" WHEN month({date_col}) = 2 AND day({date_col}) = 29 THEN 'leap_day' ELSE 'ordinary' END",
    )


@dataclass(frozen=True)
class Bands:
    """Numeric bands. ``below`` maps labels to exclusive upper bounds, in ascending order."""

    below: Mapping[str, int]
    top: str
    unknown: str = "Unknown"

    @property
    def labels(self) -> tuple[str, ...]:
        """Band labels from lowest to highest, excluding ``unknown``."""
        return (*self.below, self.top)

    def label(self, amount: Sql) -> Sql:
        """Build a CASE expression that maps ``amount`` to its band label."""
        when_clauses = " ".join(
            f"WHEN {amount} < {limit} THEN {literal(label)}"
            for label, limit in self.below.items()
        )
        return (
            f"CASE {when_clauses} WHEN {amount} IS NOT NULL THEN {literal(self.top)}"
            f" ELSE {literal(self.unknown)} END"
        )


def banded(name: str, amount_col: str, bands: Bands) -> Derivation:
    """Derive a band label from a numeric column. Negative values fall in the lowest band."""
    band_summary = ", ".join(
        f"below {limit} {label}" for label, limit in bands.below.items()
    )
    return Derivation(
        name,
        (amount_col,),
        bands.label(amount_col),
        kind="Banding",
        rule=f"From {amount_col}: {band_summary}, otherwise {bands.top}",
        null_handling=f"Null gives {bands.unknown}",
        never_null=True,
        cases=bands.label(amount_col),
    )


def status_flag(name: str, status_col: str, wanted: str) -> Derivation:
    """Flag rows whose status equals ``wanted``, ignoring case and trailing spaces."""
    matches = normalized_in(status_col, [wanted])
    return Derivation(
        name,
        (status_col,),
        f"coalesce({matches}, false)",
        kind="Flag",
        rule=f"Whether {status_col} is {wanted}, ignoring case and trailing spaces",
        null_handling="Null gives false",
        never_null=True,
        cases=f"coalesce(CAST({matches} AS STRING), 'null')",
    )
