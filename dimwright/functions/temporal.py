"""Expressions for ``timestamp_ntz`` values that avoid time zone conversion.

``date_trunc`` and ``date_format`` convert to the session time zone first, which shifts timestamps
that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from dimwright.functions.sql import Sql, literal

_EPOCH = literal(datetime(1970, 1, 1))
_WHOLE_SECOND_WIDTH = len("yyyy-MM-dd HH:mm:ss")


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Compute the exact elapsed seconds from ``start`` to ``end``, including fractions."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def second_boundaries(start: Sql, end: Sql) -> Sql:
    """Count second boundaries crossed from ``start`` to ``end``: 0.9 s to 1.1 s crosses one."""
    start_seconds, end_seconds = (
        f"floor({seconds_between(_EPOCH, ts)})" for ts in (start, end)
    )
    return f"CAST({end_seconds} - {start_seconds} AS BIGINT)"


def whole_second_text(timestamp: Sql) -> Sql:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return f"substring(CAST({timestamp} AS STRING), 1, {_WHOLE_SECOND_WIDTH})"


def time_text(timestamp: Sql) -> Sql:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    fraction = f"substring(CAST({timestamp} AS STRING), {_WHOLE_SECOND_WIDTH + 2})"
    return f"concat({whole_second_text(timestamp)}, '.', rpad({fraction}, 6, '0'))"
