"""Time parsing for dump timestamps and dashboard dates."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dump timestamps are ISO-8601 UTC with a literal Z, e.g. 2019-06-01T10:00:00Z.
WIKI_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
# 'X' reads the trailing Z as a zero offset, so the result is UTC whatever the
# session time zone is.
WIKI_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def parse_wiki_time(raw: Column) -> Column:
    """Parse a dump timestamp; null when null, malformed or not a real time."""
    return F.when(
        raw.rlike(WIKI_TIME_SHAPE), F.try_to_timestamp(raw, F.lit(WIKI_TIME_FORMAT))
    )


def strict_date(raw: Column) -> Column:
    """Midnight UTC of a ``YYYY-MM-DD`` string; null for any other shape."""
    return F.when(
        raw.rlike(DATE_SHAPE),
        F.try_to_timestamp(F.concat(raw, F.lit("T00:00:00Z")), F.lit(WIKI_TIME_FORMAT)),
    )


def midnight_of(day: str) -> Column:
    """A literal bound: midnight UTC at the start of ``day`` (``YYYY-MM-DD``); ``ValueError`` for anything else."""
    if not re.match(DATE_SHAPE, day):
        raise ValueError(f"not a YYYY-MM-DD date: {day!r}")
    dt.date.fromisoformat(day)
    return strict_date(F.lit(day))
