"""Every tick-history job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from quotestream.plans import history, history_sql
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("moving_average", history_sql.MOVING_AVERAGE_SQL),
    ("moving_average_open", history_sql.MOVING_AVERAGE_OPEN_SQL),
    ("moving_average_daily", history_sql.MOVING_AVERAGE_DAILY_SQL),
    ("trading_volume", history_sql.TRADING_VOLUME_SQL),
    ("tumbling_trading_volume", history_sql.TUMBLING_TRADING_VOLUME_SQL),
    ("window_counts", history_sql.WINDOW_COUNTS_SQL),
    ("open_close_averages", history_sql.OPEN_CLOSE_AVERAGES_SQL),
    ("net_profit", history_sql.NET_PROFIT_SQL),
    ("gain_loss_totals", history_sql.GAIN_LOSS_TOTALS_SQL),
    ("symbol_window_summary", history_sql.SYMBOL_WINDOW_SUMMARY_SQL),
    ("symbol_listing_summary", history_sql.SYMBOL_LISTING_SUMMARY_SQL),
    ("bar_change", history_sql.BAR_CHANGE_SQL),
    ("gain_bars", history_sql.GAIN_BARS_SQL),
    ("loss_bars", history_sql.LOSS_BARS_SQL),
    ("rsi", history_sql.RSI_SQL),
    ("rsi_daily", history_sql.RSI_DAILY_SQL),
    ("rsi_bounded", history_sql.RSI_BOUNDED_SQL),
    ("rsi_out_of_range", history_sql.RSI_OUT_OF_RANGE_SQL),
    ("max_profit", history_sql.MAX_PROFIT_SQL),
    ("top_volume", history_sql.TOP_VOLUME_SQL),
    ("top_volume_short_window", history_sql.TOP_VOLUME_SHORT_WINDOW_SQL),
    ("rank_by_profit", history_sql.RANK_BY_PROFIT_SQL),
    ("rank_by_volume", history_sql.RANK_BY_VOLUME_SQL),
    ("window_leaders", history_sql.WINDOW_LEADERS_SQL),
    ("leader_counts", history_sql.LEADER_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    tables = f"{data_dir}/{scale}"
    actual = getattr(history, name)(spark, tables).toPandas()
    expected = duck_rows(tables, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, list(expected.columns))
