"""Timestamp literals that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``text`` read as UTC (``YYYY-MM-DD HH:MM[:SS]``)."""
    moment = dt.datetime.fromisoformat(text.replace("Z", ""))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
