-- uses: stored_bars
SELECT asset_type, freq, symbol, timestamp, close / previous AS price_ratio,
       CASE WHEN n >= 20 THEN avg(close) OVER last_20 END AS sma_20,
       sma_20 + 2 * stddev_pop(close) OVER last_20 AS band_upper,
       sma_20 - 2 * stddev_pop(close) OVER last_20 AS band_lower,
       CASE WHEN n >= 20 THEN max(high) OVER last_20 END AS high_20,
       CASE WHEN n >= 20 THEN min(low) OVER last_20 END AS low_20,
       CASE WHEN n >= 14 THEN avg(greatest(high, low, previous) - least(high, low, previous)) OVER last_14 END AS atr_14
FROM (
    SELECT *, lag(close) OVER series AS previous, row_number() OVER series AS n FROM stored_bars
    WHERE isfinite(high) AND high > 0 AND isfinite(low) AND low > 0 AND isfinite(close) AND close > 0
    WINDOW series AS (PARTITION BY asset_type, freq, symbol ORDER BY timestamp)
)
WINDOW last_20 AS (PARTITION BY asset_type, freq, symbol ORDER BY timestamp ROWS 19 PRECEDING),
       last_14 AS (PARTITION BY asset_type, freq, symbol ORDER BY timestamp ROWS 13 PRECEDING)
