"""Specification of an SCD Type 1 dimension: updates overwrite rows and no history is kept."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dimwright.functions.comparison import normalize_key
from dimwright.functions.derivations import Derivation
from dimwright.model.schema import TableSchema


class ComparisonMode(Enum):
    """Change detection mode that determines when a merge updates a matched row."""

    DEFAULT = "default"
    """Update when a tracked column differs under key normalization; null equals '' or 0."""
    STRICT = "strict"
    """Update when any copied column differs under exact comparison."""
    OVERWRITE = "overwrite"
    """Update every matched row, whether or not it changed."""


class ColumnRole(Enum):
    """How a dimension column is populated. Values are the labels used in the mapping document."""

    SURROGATE_KEY = "Surrogate Key"
    BUSINESS_KEY = "Business Key"
    COPIED = "1:1 Mapping"
    DERIVED = "Transformed"
    LOAD_STAMP = "System"


@dataclass(frozen=True)
class DimensionSpec:
    """Configuration for loading, validating and profiling a dimension.

    Target columns other than keys, derived columns and the load timestamp are copied from the
    source column of the same name. Of those, only ``tracked`` columns can trigger an update. Key
    matching ignores trailing spaces, and ignores case unless ``case_sensitive`` is set.

    ``modified_stamp`` is the source's last-modified timestamp column, required for incremental
    loads and change feeds. Data files are sorted by ``lookup_columns``, which readers filter on.
    """

    source: TableSchema
    staging: TableSchema
    target: TableSchema
    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    derivations: tuple[Derivation, ...] = ()
    load_stamp: str = "load_date"
    modified_stamp: str | None = None
    lookup_columns: tuple[str, ...] = ()
    comparison: ComparisonMode = ComparisonMode.DEFAULT
    case_sensitive: bool = False

    def __post_init__(self) -> None:
        source_columns = [self.business_key, *self.copied]
        declared_columns = [
            self.business_key,
            self.surrogate_key,
            self.load_stamp,
            *self.derived,
        ]
        derivation_inputs = [name for rule in self.derivations for name in rule.inputs]
        for expected, available, location in (
            (declared_columns, self.target.names, self.target.name),
            (source_columns, self.staging.names, self.staging.name),
            (self.staging.names, self.source.names, self.source.name),
            ([*self.tracked, *derivation_inputs], source_columns, "the copied columns"),
            (self.lookup_columns, self.target.names, self.target.name),
            ([self.business_key], self.staging.required, "staging's required columns"),
            ([self.business_key], self.staging.unique, "staging's keys"),
            (
                [self.business_key, self.surrogate_key],
                self.target.unique,
                "the target's keys",
            ),
        ):
            if missing := [name for name in expected if name not in available]:
                raise ValueError(f"{', '.join(missing)} not found in {location}")

    @property
    def derived(self) -> dict[str, Derivation]:
        return {rule.name: rule for rule in self.derivations}

    @property
    def copied(self) -> list[str]:
        return [
            name for name in self.target.names if self.role(name) is ColumnRole.COPIED
        ]

    def role(self, name: str) -> ColumnRole:
        """Return the role of a target column."""
        fixed_roles = {
            self.surrogate_key: ColumnRole.SURROGATE_KEY,
            self.business_key: ColumnRole.BUSINESS_KEY,
            self.load_stamp: ColumnRole.LOAD_STAMP,
        }
        return fixed_roles.get(
            name, ColumnRole.DERIVED if name in self.derived else ColumnRole.COPIED
        )

    def match_key(self) -> Column:
        """Return the normalized business key used as the join key."""
        key_field = self.target[self.business_key]
        return expr(
            normalize_key(key_field.name, key_field.data_type, self.case_sensitive)
        )

    def comparing(self, comparison: ComparisonMode) -> DimensionSpec:
        """Return a copy of this spec with the given comparison mode."""
        return replace(self, comparison=comparison)
