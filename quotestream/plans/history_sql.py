"""Reference SQL (DuckDB dialect) for the tick-history analytics.

Each constant states, over the tables registered as views under their own
names, what the job of the same name in ``history`` returns.  They are
written the plain way, with real joins and sorts, so that the fused Spark
plans are checked against an independent formulation.
"""

from __future__ import annotations


def _windowed(columns: str, where: str, length_s: int = 600, slide_s: int = 300) -> str:
    # Each row is copied into the length/slide windows that hold it.
    slide_us = slide_s * 1_000_000
    return f"""
        SELECT {columns},
               make_timestamp((epoch_us(ts) // {slide_us} - r.i) * {slide_us}) AS window_start,
               make_timestamp((epoch_us(ts) // {slide_us} - r.i) * {slide_us} + {length_s * 1_000_000}) AS window_end
        FROM quote_ticks, range({length_s // slide_s}) AS r(i)
        WHERE {where}"""


def _mean_sql(price: str, name: str, length_s: int = 600, slide_s: int = 300) -> str:
    return f"""
    SELECT window_start, window_end, symbol, CAST(SUM({price}) AS DOUBLE) / COUNT(*) AS {name}
    FROM ({_windowed(f"symbol, {price}", f"symbol IS NOT NULL AND {price} IS NOT NULL", length_s, slide_s)})
    GROUP BY window_start, window_end, symbol"""


def _volume_sql(length_s: int = 600, slide_s: int = 300) -> str:
    return f"""
    SELECT window_start, window_end, symbol, CAST(SUM(volume) AS DOUBLE) AS total_volume
    FROM ({_windowed("symbol, volume", "symbol IS NOT NULL AND volume IS NOT NULL", length_s, slide_s)})
    GROUP BY window_start, window_end, symbol"""


def _top_volume_sql(length_s: int = 600, slide_s: int = 300) -> str:
    return f"""
    SELECT window_start, window_end, symbol, total_volume FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total_volume DESC, symbol) AS rn
        FROM ({_volume_sql(length_s, slide_s)}))
    WHERE rn = 1"""


# Mean close and mean open, computed separately and joined on window and symbol.
_OPEN_CLOSE_JOINED = f"""
    SELECT c.window_start, c.window_end, c.symbol, o.avg_open, c.avg_close
    FROM (
        SELECT window_start, window_end, symbol, CAST(SUM(close) AS DOUBLE) / COUNT(*) AS avg_close
        FROM ({_windowed("symbol, close", "symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL")})
        GROUP BY ALL
    ) AS c
    JOIN (
        SELECT window_start, symbol, CAST(SUM(open) AS DOUBLE) / COUNT(*) AS avg_open
        FROM ({_windowed("symbol, open", "symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL")})
        GROUP BY ALL
    ) AS o
    ON c.window_start = o.window_start AND c.symbol = o.symbol"""

_NET_PROFIT = f"""
    SELECT window_start, window_end, symbol,
           CASE WHEN avg_close - avg_open > 0 THEN avg_close - avg_open ELSE 0.0 END AS profit
    FROM ({_OPEN_CLOSE_JOINED})"""

# Profit with its margin in whole numbers, as differences of doubles do not tell ties.
_EXACT_PROFIT = f"""
    SELECT p.*, m.margin
    FROM ({_NET_PROFIT}) AS p
    JOIN (
        SELECT window_start, symbol,
               GREATEST(CAST(SUM((close - open) * 10000) AS HUGEINT) * 1000000000000 // COUNT(*), 0) AS margin
        FROM ({_windowed("symbol, open, close", "symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL")})
        GROUP BY ALL
    ) AS m
    ON p.window_start = m.window_start AND p.symbol = m.symbol"""

def _gains_losses_joined(length_s: int = 600, slide_s: int = 300) -> str:
    # Gains and losses summed separately and inner-joined, as the original job does.
    return f"""
    SELECT g.window_start, g.window_end, g.symbol, g.gain, l.loss, g.n_gain, l.n_loss
    FROM (
        SELECT window_start, window_end, symbol, CAST(SUM(close - open) AS DOUBLE) AS gain, COUNT(*) AS n_gain
        FROM ({_windowed("symbol, open, close", "symbol IS NOT NULL AND close > open", length_s, slide_s)})
        GROUP BY ALL
    ) AS g
    JOIN (
        SELECT window_start, symbol, CAST(SUM(open - close) AS DOUBLE) AS loss, COUNT(*) AS n_loss
        FROM ({_windowed("symbol, open, close", "symbol IS NOT NULL AND close < open", length_s, slide_s)})
        GROUP BY ALL
    ) AS l
    ON g.window_start = l.window_start AND g.symbol = l.symbol"""


def _reference_rsi(length_s: int = 600, slide_s: int = 300) -> str:
    joined = _gains_losses_joined(length_s, slide_s)
    # A single loss keeps its minus sign; DuckDB's x / 0 on doubles is infinite.
    return f"""
    SELECT window_start, window_end, symbol,
           CASE WHEN 1 + gain / (CASE WHEN n_loss = 1 THEN -loss ELSE loss END) = 0 THEN CAST('-Infinity' AS DOUBLE)
                ELSE 100 - 100 / (1 + gain / (CASE WHEN n_loss = 1 THEN -loss ELSE loss END)) END AS rsi,
           gain, loss, n_loss
    FROM ({joined})"""


MOVING_AVERAGE_SQL = _mean_sql("close", "sma")
MOVING_AVERAGE_OPEN_SQL = _mean_sql("open", "avg_open")
MOVING_AVERAGE_DAILY_SQL = _mean_sql("close", "sma", 86400, 43200)
TRADING_VOLUME_SQL = _volume_sql()
TUMBLING_TRADING_VOLUME_SQL = _volume_sql(300, 300)
TOP_VOLUME_SQL = _top_volume_sql()
TOP_VOLUME_SHORT_WINDOW_SQL = _top_volume_sql(240, 120)

WINDOW_COUNTS_SQL = f"""
    SELECT window_start, window_end, symbol, COUNT(*) AS n_ticks
    FROM ({_windowed("symbol", "symbol IS NOT NULL")})
    GROUP BY ALL"""

OPEN_CLOSE_AVERAGES_SQL = _OPEN_CLOSE_JOINED
NET_PROFIT_SQL = _NET_PROFIT
GAIN_LOSS_TOTALS_SQL = _gains_losses_joined()

MAX_PROFIT_SQL = f"""
    SELECT window_start, window_end, CASE WHEN margin > 0 THEN symbol END AS symbol, profit FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY margin DESC, symbol) AS rn
        FROM ({_EXACT_PROFIT}))
    WHERE rn = 1"""

RANK_BY_PROFIT_SQL = f"""
    SELECT window_start, window_end, symbol, profit,
           CAST(row_number() OVER (PARTITION BY window_start ORDER BY margin DESC, symbol) AS INTEGER) AS rank
    FROM ({_EXACT_PROFIT})"""

RANK_BY_VOLUME_SQL = f"""
    SELECT window_start, window_end, symbol, total_volume,
           CAST(row_number() OVER (PARTITION BY window_start ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank
    FROM ({_volume_sql()})"""

RSI_SQL = f"SELECT window_start, window_end, symbol, rsi FROM ({_reference_rsi()})"
RSI_DAILY_SQL = f"SELECT window_start, window_end, symbol, rsi FROM ({_reference_rsi(86400, 43200)})"

RSI_BOUNDED_SQL = f"""
    SELECT window_start, window_end, symbol,
           CASE WHEN gain + loss > 0 THEN 100 * (gain / (gain + loss)) END AS rsi
    FROM (
        SELECT window_start, window_end, symbol,
               COALESCE(CAST(SUM(CASE WHEN close > open THEN close - open END) AS DOUBLE), 0) AS gain,
               COALESCE(CAST(SUM(CASE WHEN close < open THEN open - close END) AS DOUBLE), 0) AS loss
        FROM ({_windowed("symbol, open, close", "symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL")})
        GROUP BY ALL)"""

RSI_OUT_OF_RANGE_SQL = f"""
    SELECT window_start, window_end, symbol, rsi AS rsi_reference,
           100 * (gain / (gain + loss)) AS rsi_bounded, n_loss
    FROM ({_reference_rsi()})
    WHERE rsi < 0 OR rsi > 100"""

SYMBOL_WINDOW_SUMMARY_SQL = f"""
    SELECT window_start, window_end, symbol, COUNT(*) AS n_ticks,
           CAST(SUM(close) AS DOUBLE) / COUNT(close) AS sma,
           CAST(SUM(open) AS DOUBLE) / COUNT(open) AS avg_open,
           CAST(SUM(volume) AS DOUBLE) AS total_volume,
           CASE WHEN COUNT(close - open) > 0
                THEN COALESCE(CAST(SUM(CASE WHEN close > open THEN close - open END) AS DOUBLE), 0) END AS gain,
           CASE WHEN COUNT(close - open) > 0
                THEN COALESCE(CAST(SUM(CASE WHEN close < open THEN open - close END) AS DOUBLE), 0) END AS loss
    FROM ({_windowed("symbol, open, close, volume", "symbol IS NOT NULL")})
    GROUP BY ALL"""

SYMBOL_LISTING_SUMMARY_SQL = f"""
    SELECT w.window_start, w.window_end, w.symbol, s.issuer, s.venue, s.currency,
           w.n_ticks, w.sma, w.avg_open, w.total_volume, w.gain, w.loss
    FROM ({SYMBOL_WINDOW_SUMMARY_SQL}) AS w LEFT JOIN symbols AS s ON w.symbol = s.symbol"""

WINDOW_LEADERS_SQL = f"""
    SELECT COALESCE(p.window_start, v.window_start) AS window_start,
           COALESCE(p.window_end, v.window_end) AS window_end,
           p.symbol AS profit_symbol, p.profit, v.symbol AS volume_symbol, v.total_volume
    FROM ({MAX_PROFIT_SQL}) AS p
    FULL OUTER JOIN ({TOP_VOLUME_SQL}) AS v ON p.window_start = v.window_start"""

LEADER_COUNTS_SQL = f"""
    WITH vol AS (SELECT symbol, COUNT(*) AS n FROM ({TOP_VOLUME_SQL}) GROUP BY symbol),
         prof AS (SELECT symbol, COUNT(*) AS n FROM ({MAX_PROFIT_SQL}) WHERE symbol IS NOT NULL GROUP BY symbol),
         everyone AS (SELECT symbol FROM symbols UNION SELECT symbol FROM vol UNION SELECT symbol FROM prof)
    SELECT e.symbol, COALESCE(vol.n, 0) AS volume_windows, COALESCE(prof.n, 0) AS profit_windows
    FROM everyone AS e LEFT JOIN vol ON e.symbol = vol.symbol LEFT JOIN prof ON e.symbol = prof.symbol"""

BAR_CHANGE_SQL = """
    SELECT tick_id, symbol, ts, CAST(close - open AS DOUBLE) AS change
    FROM quote_ticks WHERE open IS NOT NULL AND close IS NOT NULL"""
GAIN_BARS_SQL = BAR_CHANGE_SQL + " AND close > open"
LOSS_BARS_SQL = BAR_CHANGE_SQL + " AND close < open"
