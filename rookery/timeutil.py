"""The run time ``as_of``: one explicit value per run instead of the wall clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"
_EPOCH = _dt.datetime(1970, 1, 1)


def parse_as_of(as_of: str | _dt.datetime | None) -> _dt.datetime:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.replace(tzinfo=None)
    return _dt.datetime.fromisoformat(str(as_of))


def as_of_lit(as_of: str | _dt.datetime | None) -> Column:
    """``as_of`` as a TIMESTAMP_NTZ literal."""
    return F.lit(parse_as_of(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_epoch(as_of: str | _dt.datetime | None) -> float:
    """``as_of`` in epoch seconds, reading it as UTC."""
    return (parse_as_of(as_of) - _EPOCH).total_seconds()
