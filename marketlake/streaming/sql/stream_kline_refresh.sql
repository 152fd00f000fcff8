-- uses: fetched_bars, frequencies
SELECT asset_type, freq, symbol, timestamp, open, high, low, close, volume, turnover, as_of
FROM fetched_bars
JOIN (SELECT asset_type, symbol, freq, period_start, max(as_of) AS as_of FROM judged_fetches WHERE sound GROUP BY ALL)
    USING (asset_type, symbol, freq, period_start, as_of)
JOIN frequencies USING (freq)
WHERE day(period_start) = 1
