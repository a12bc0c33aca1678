"""Strict parsing of input strings into dates, timestamps and numbers.

Spark's casts accept '1996' as a date and '4.2e4' as an amount. Such values are more likely
malformed input than intentional shorthand, so each type has exactly one accepted format.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from dimwright.functions.sql import Sql, literal


class TypeFormat(NamedTuple):
    """The regex for a type's accepted format and the violation code reported on a mismatch."""

    pattern: str
    violation: str


_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_INTEGER = r"[+-]?[0-9]+"
_AMOUNT = rf"{_INTEGER}(\.[0-9]+)?"

TYPE_FORMATS = {
    DateType: TypeFormat(_DATE, "bad_date"),
    TimestampNTZType: TypeFormat(f"{_DATE} {_TIME}", "bad_time"),
    DecimalType: TypeFormat(_AMOUNT, "bad_amount"),
    DoubleType: TypeFormat(_AMOUNT, "bad_number"),
    IntegerType: TypeFormat(_INTEGER, "bad_number"),
    LongType: TypeFormat(_INTEGER, "bad_number"),
    BooleanType: TypeFormat("(?i:true|false|0|1)", "bad_flag"),
}


def parse(text: Sql, data_type: DataType) -> Sql:
    """Parse a string as ``data_type``, producing null if it is blank, invalid or out of range.

    Surrounding spaces are ignored. Decimals are rounded half away from zero to the type's scale.
    """
    pattern = literal(rf"\A *{TYPE_FORMATS[type(data_type)].pattern} *\z")
    return f"IF({text} RLIKE {pattern}, TRY_CAST(trim({text}) AS {data_type.simpleString()}), NULL)"
