-- uses: request_windows, stored_bars, ledger_entries
WITH emptied AS (
    SELECT asset_type, symbol, freq, period_start FROM ledger_entries WHERE data_type = 'klines' GROUP BY ALL
    HAVING max(as_of) FILTER (status = 'empty') > coalesce(max(as_of) FILTER (status = 'written'), '-infinity')
), live AS (
    SELECT * FROM (SELECT *, date_trunc('month', timestamp)::DATE AS period_start FROM stored_bars)
    ANTI JOIN emptied USING (asset_type, symbol, freq, period_start)
)
SELECT request_id, w.symbol, count(timestamp) AS n_bars, min(timestamp) AS first_bar, max(timestamp) AS last_bar,
       max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
       sum(volume) FILTER (isfinite(volume)) AS volume
FROM request_windows AS w
LEFT JOIN live AS b ON b.asset_type = w.asset_type AND b.freq = w.freq AND b.symbol = w.symbol
    AND b.timestamp >= window_start AND b.timestamp < window_end
WHERE data_type = 'klines'
GROUP BY ALL
