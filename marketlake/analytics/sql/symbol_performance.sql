-- uses: daily_returns
WITH worst AS (
    SELECT asset_type, symbol, max(1 - close / peak) AS max_drawdown,
           first(timestamp ORDER BY 1 - close / peak DESC, timestamp) AS trough_time,
           first(peak ORDER BY 1 - close / peak DESC, timestamp) AS peak
    FROM (SELECT *, max(close) OVER (PARTITION BY asset_type, symbol ORDER BY timestamp) AS peak FROM daily_closes)
    GROUP BY ALL
)
SELECT asset_type, symbol, count(*) AS n_days, arg_max(close, timestamp) / arg_min(close, timestamp) AS growth,
       stddev_samp(value) * sqrt(365) AS volatility, max_drawdown, min(timestamp) FILTER (close = peak) AS peak_time,
       trough_time,
       min(timestamp) FILTER (max_drawdown > 0 AND timestamp > trough_time AND close >= peak) AS recovery_time
FROM daily_closes JOIN worst USING (asset_type, symbol) LEFT JOIN daily_returns USING (asset_type, symbol, timestamp)
GROUP BY ALL
