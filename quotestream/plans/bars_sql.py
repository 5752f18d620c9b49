"""Reference SQL (DuckDB dialect) for the jobs of the same names in ``bars``."""

_SYMBOL = r"upper(trim(symbol, E' \t\n\r\f' || chr(11)))"

CLEAN_TICK_HISTORY_SQL = f"""
    SELECT tick_id, {_SYMBOL} AS symbol, ts, open, high, low, close, volume, source_file, arrival_ts
    FROM quote_ticks
    WHERE symbol IS NOT NULL AND volume IS NOT NULL AND open BETWEEN low AND high AND close BETWEEN low AND high
    QUALIFY row_number() OVER (
        PARTITION BY {_SYMBOL}, ts
        ORDER BY arrival_ts DESC, tick_id DESC, open DESC, high DESC, low DESC, close DESC, volume DESC, source_file DESC) = 1"""

DAILY_CANDLES_SQL = f"""
    SELECT CAST(ts AS DATE) AS day, symbol, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
    FROM ({CLEAN_TICK_HISTORY_SQL}) GROUP BY ALL"""

# Every pair of bars of a day, where the job looks at the cheapest earlier bar only.
BEST_INTRADAY_TRADE_SQL = f"""
    WITH bars AS ({CLEAN_TICK_HISTORY_SQL})
    SELECT CAST(b.ts AS DATE) AS day, b.symbol, b.ts AS buy_ts, b.close AS buy_price,
           s.ts AS sell_ts, s.close AS sell_price, s.close - b.close AS profit
    FROM bars AS b JOIN bars AS s
      ON b.symbol = s.symbol AND CAST(b.ts AS DATE) = CAST(s.ts AS DATE) AND b.ts < s.ts AND s.close > b.close
    QUALIFY row_number() OVER (PARTITION BY b.symbol, CAST(b.ts AS DATE) ORDER BY s.close - b.close DESC, b.ts, s.ts) = 1"""


FILLED_CANDLES_SQL = f"""
    WITH candles AS (
        SELECT date_trunc('minute', ts) AS slot_start, symbol, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
               arg_max(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume
        FROM ({CLEAN_TICK_HISTORY_SQL}) GROUP BY ALL),
    grid AS (
        SELECT s.slot_start, f.symbol FROM (SELECT DISTINCT slot_start FROM candles) AS s
        JOIN (SELECT symbol, min(slot_start) AS first FROM candles GROUP BY symbol) AS f ON s.slot_start >= f.first)
    SELECT g.slot_start, g.symbol, if(quiet, c.close, c.open) AS open, if(quiet, c.close, c.high) AS high,
           if(quiet, c.close, c.low) AS low, c.close, if(quiet, 0, c.volume) AS volume, quiet AS filled
    FROM (SELECT g.*, c.slot_start AS latest, c.slot_start < g.slot_start AS quiet
          FROM grid AS g ASOF JOIN candles AS c ON g.symbol = c.symbol AND g.slot_start >= c.slot_start) AS g
    JOIN candles AS c ON c.symbol = g.symbol AND c.slot_start = g.latest"""

MOVING_AVERAGE_BACKTEST_SQL = f"""
    WITH bars AS (
        SELECT symbol, ts, close, count(*) OVER last = 20 AND close * 20 > sum(close) OVER last AS above
        FROM ({CLEAN_TICK_HISTORY_SQL})
        WINDOW last AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
    turns AS (
        SELECT * FROM bars QUALIFY above <> coalesce(lag(above) OVER (PARTITION BY symbol ORDER BY ts), false)),
    trades AS (
        SELECT symbol, above, ts AS buy_ts, close AS buy_price, lead(ts) OVER w AS sell_ts, lead(close) OVER w AS sell_price
        FROM turns WINDOW w AS (PARTITION BY symbol ORDER BY ts))
    SELECT symbol, buy_ts, buy_price, sell_ts, sell_price, sell_price - buy_price AS profit FROM trades WHERE above"""

# Every pair of symbols on every day, where the job multiplies matrices.
PRICE_CORRELATIONS_SQL = f"""
    WITH closes AS (
        SELECT symbol, day, CAST(close AS DOUBLE) AS close,
               CAST(lag(close) OVER (PARTITION BY symbol ORDER BY day) AS DOUBLE) AS before
        FROM ({DAILY_CANDLES_SQL})),
    returns AS (SELECT symbol, day, close / before - 1 AS change FROM closes WHERE before <> 0)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
    FROM returns AS a JOIN returns AS b ON a.day = b.day AND a.symbol < b.symbol
    GROUP BY ALL HAVING count(*) >= 3"""
