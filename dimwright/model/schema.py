"""Table schemas with metadata that Parquet cannot express: length limits, defaults and keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
AMOUNT = DecimalType(18, 2)
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


class Default(Enum):
    """Column defaults that are resolved at run time."""

    RUN_TIME = "run time"


def upstream_name(name: str) -> str:
    """Convert a table or column name to upstream PascalCase, e.g. customer_id to CustomerID."""
    return "".join(
        "ID" if word == "id" else word.capitalize() for word in name.split("_")
    )


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in UTF-16 code units, as in the upstream databases."""

    name: str
    data_type: DataType
    description: str = ""
    max_length: int | None = None
    required: bool = False
    default: object = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"{self.name!r} would need quoting in SQL; rename the column"
            )

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def type_text(self) -> str:
        """The data type formatted for documentation, e.g. string(20)."""
        return self.data_type.simpleString() + (
            f"({self.max_length})" if self.max_length else ""
        )

    @property
    def default_text(self) -> str | None:
        """The default value formatted for documentation."""
        if isinstance(self.default, Default):
            return self.default.value
        if isinstance(self.default, bool):
            return str(self.default).lower()
        return None if self.default is None else str(self.default)


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered columns. Each entry in ``unique`` is a single-column unique key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    description: str = ""

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __getitem__(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def struct(self) -> StructType:
        """The Spark schema. All columns are nullable so invalid rows can be read and reported."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table schema."""
        return tuple(self[name] for name in names)

    def only(self, *names: str) -> TableSchema:
        """Return a copy of this schema projected to the given columns."""
        unique = tuple(name for name in self.unique if name in names)
        return replace(self, fields=self.pick(*names), unique=unique)
