"""The chunked (skew-safe) window layout gives the same answers as one window per series."""

from __future__ import annotations

import pytest

from fxlake.operators import returns
from fxlake.plans import marts
from fxlake.sources.tables import read_table
from tests.conftest import assert_same, duck, same_rows, tables_dir
from tests.fixtures import rates_frame

K3 = ["data_source", "currency_pair", "timestamp"]


def rounded(df):
    """Rows with numbers at nine digits: the order of a sum may change the last ones."""
    return [tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in df.collect()]


@pytest.mark.parametrize("first,returned", [(None, None), (0.0, None), (2.0, 0.5)])
def test_period_returns_start_from_the_first_close(spark, first, returned):
    # One made-up week of twelve hourly closes; only the first differs.
    import datetime as dt
    start = dt.datetime(2026, 8, 17, tzinfo=dt.timezone.utc)
    df = rates_frame(spark, [("ecb", "EUR/USD", start + dt.timedelta(hours=i), "reference_rate", None, None, None,
                              3.0 if i else first, None) for i in range(12)])
    for chunk_rows in (5, 1000):
        rows = returns.currency_performance(df, chunk_rows=chunk_rows).orderBy("timestamp").collect()
        assert [r["weekly_return"] for r in rows[1:]] == [returned] * 11
        assert [r["monthly_return"] for r in rows[1:]] == [returned] * 11


@pytest.mark.parametrize("chunk_rows", [97, 500])
def test_chunked_currency_performance(spark, chunk_rows):
    path = tables_dir("sf0.01")
    rates = read_table(spark, path, "stored_rates")
    got = returns.currency_performance(rates, chunk_rows=chunk_rows)
    assert_same(got, duck(path), marts.CURRENCY_PERFORMANCE_SQL, K3)


@pytest.mark.parametrize("chunk_rows", [120, 333])
def test_chunked_volatility_trends(spark, chunk_rows):
    path = tables_dir("sf0.01")
    rates = read_table(spark, path, "stored_rates")
    got = returns.volatility_trends(rates, chunk_rows=chunk_rows)
    assert same_rows(rounded(got), rounded(returns.volatility_trends(rates)))


def test_chunked_log_returns_on_odd_rows(spark):
    path = tables_dir("odd")
    rates = read_table(spark, path, "stored_rates")
    assert_same(returns.log_returns(rates, chunk_rows=64), duck(path), marts.LOG_RETURNS_SQL, K3)


def test_halo_must_fit_in_a_chunk(spark):
    rates = read_table(spark, tables_dir("sf0.001"), "stored_rates")
    with pytest.raises(ValueError):
        returns.volatility_trends(rates, chunk_rows=50)


def test_chunked_layout_bounds_every_window_group(spark):
    # One made-up series holds most rows, as a hot pair would at scale.
    import datetime as dt
    from fxlake import schemas
    from fxlake.operators import series
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("twelve_data", "EUR/USD", base + dt.timedelta(hours=i), "ohlc", 1.0, 1.0, 1.0, 1.0 + i * 1e-6, None,
             None, base, base) for i in range(3000)]
    rows += [("twelve_data", "GBP/USD", base + dt.timedelta(days=i), "ohlc", 1.0, 1.0, 1.0, 1.0, None, None, base, base)
             for i in range(300)]
    df = spark.createDataFrame(rows, schemas.STORED_RATES)
    laid, lay = series.layout(df, 89, chunk_rows=400)
    assert lay.chunked
    sizes = [r["count"] for r in laid.groupBy("data_source", "currency_pair", "_chunk").count().collect()]
    assert max(sizes) <= 400 + 89 and len(sizes) >= 9
    mart = returns.volatility_trends(df, chunk_rows=400)
    plain = returns.volatility_trends(df)
    assert same_rows(mart.collect(), plain.collect())
