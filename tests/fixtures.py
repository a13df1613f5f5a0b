"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import namedtuple

from fxlake import schemas

UTC = dt.timezone.utc

# The eleven-row EUR/USD daily sample used by the dashboard (dates and closes).
SAMPLE = [
    ("2026-08-04", 1.1562), ("2026-08-05", 1.1571), ("2026-08-06", 1.1580), ("2026-08-07", 1.1604),
    ("2026-08-10", 1.1612), ("2026-08-11", 1.1596), ("2026-08-12", 1.1587), ("2026-08-13", 1.1579),
    ("2026-08-14", 1.1567), ("2026-08-17", 1.1593), ("2026-08-18", 1.1576),
]


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def sample_rates(spark, rows=SAMPLE, source="ecb_via_frankfurter", pair="EUR/USD"):
    data = [(source, pair, day(d), "reference_rate", None, None, None, c, None, None, day(d), day(d))
            for d, c in rows]
    return spark.createDataFrame(data, schemas.STORED_RATES)


def rates_frame(spark, rows):
    """Canonical rate rows ``(source, pair, timestamp, kind, open, high, low, close, volume)``."""
    return spark.createDataFrame(rows, schemas.StructType(
        [f for f in schemas.STORED_RATES.fields if f.name in schemas.RATE_COLUMNS]))


Rate = namedtuple("Rate", "pair time kind open high low close volume")


def _prices(r):
    return [p for p in (r.open, r.high, r.low, r.close) if p is not None]


# What can be wrong with a rate row whose pair is already normalised, in the order in which faults are named.
FAULTS = {
    "invalid_pair": lambda r: not re.fullmatch("[A-Z]{3}/[A-Z]{3}", r.pair or ""),
    "malformed_value": lambda r: None in (r.time, r.close) or r.kind not in {"ohlc", "reference_rate"}
    or not all(map(math.isfinite, [*_prices(r), r.volume or 0])),
    "non_positive_close": lambda r: r.close <= 0,
    "ohlc_missing": lambda r: r.kind == "ohlc" and len(_prices(r)) < 4,
    "ohlc_non_positive": lambda r: r.kind == "ohlc" and min(_prices(r)) <= 0,
    "high_inconsistent": lambda r: r.kind == "ohlc" and r.high != max(_prices(r)),
    "low_inconsistent": lambda r: r.kind == "ohlc" and r.low != min(_prices(r)),
    "negative_volume": lambda r: (r.volume or 0) < 0,
}


def first_fault(*fields):
    rate = Rate(*fields)
    return next((name for name, applies in FAULTS.items() if applies(rate)), None)
