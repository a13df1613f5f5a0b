"""Marts on the eleven-row EUR/USD sample, against values worked out by hand."""

from __future__ import annotations

import pytest

from fxlake.operators import returns
from tests.fixtures import sample_rates

# date -> (daily, weekly, monthly, volatility, ma_7, ma_30, count); None is NULL.
EXPECTED = {
    "2026-08-04": (None, 0.0, 0.0, None, 1.1562, 1.1562, 1),
    "2026-08-05": (0.000778412, 0.000778412, 0.000778412, None, 1.15665, 1.15665, 2),
    "2026-08-06": (0.000777807, 0.001556824, 0.001556824, 0.000000428, 1.1571, 1.1571, 3),
    "2026-08-07": (0.002072539, 0.003632590, 0.003632590, 0.000747339, 1.157925, 1.157925, 4),
    "2026-08-10": (0.000689417, 0.0, 0.004324511, 0.000663316, 1.15858, 1.15858, 5),
    "2026-08-11": (-0.001377885, -0.001377885, 0.002940668, 0.001240073, 1.15875, 1.15875, 6),
    "2026-08-12": (-0.000776130, -0.002152945, 0.002162256, 0.001241126, 1.158742857, 1.158742857, 7),
    "2026-08-13": (-0.000690429, -0.002841888, 0.001470334, 0.001200624, 1.158985714, 1.1586375, 8),
    "2026-08-14": (-0.001036359, -0.003875301, 0.000432451, 0.001195789, 1.158928571, 1.158422222, 9),
    "2026-08-17": (0.002247774, 0.0, 0.002681197, 0.001336258, 1.159114286, 1.15851, 10),
    "2026-08-18": (-0.001466402, -0.001466402, 0.001210863, 0.001377904, 1.158714286, 1.158427273, 11),
}


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 95])
def test_sample_marts(spark, chunk_rows):
    rates = sample_rates(spark)
    perf = {r["timestamp"].strftime("%Y-%m-%d"): r
            for r in returns.currency_performance(rates, chunk_rows=chunk_rows).collect()}
    vol = {r["timestamp"].strftime("%Y-%m-%d"): r
           for r in returns.volatility_trends(rates, chunk_rows=chunk_rows).collect()}
    assert set(perf) == set(EXPECTED) == set(vol)
    for d, (daily, weekly, monthly, sd, ma7, ma30, n) in EXPECTED.items():
        p, v = perf[d], vol[d]
        assert _approx(p["daily_return"], daily) and _approx(p["weekly_return"], weekly)
        assert _approx(p["monthly_return"], monthly)
        assert _approx(v["rolling_30_observation_volatility"], sd)
        assert _approx(v["ma_7"], ma7) and _approx(v["ma_30"], ma30) and _approx(v["ma_90"], ma30)
        assert v["rolling_sample_count"] == n and v["intraday_spread_pct"] is None


def test_zero_close_gives_null_return(spark):
    rows = [("2026-08-03", 1.0), ("2026-08-04", 0.0), ("2026-08-05", 2.0)]
    out = {r["timestamp"].day: r for r in returns.daily_returns(sample_rates(spark, rows)).collect()}
    assert out[3]["daily_return"] is None and out[4]["daily_return"] == -1.0
    assert out[5]["daily_return"] is None
