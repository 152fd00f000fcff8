-- uses: kline_records_scan, judged_fetches
SELECT asset_type, symbol, freq, period_start, as_of, make_timestamp(start_ms * 1000) AS timestamp,
       open, high, low, close, volume, turnover
FROM kline_records_scan JOIN judged_fetches USING (asset_type, symbol, freq, period_start, as_of)
WHERE sound AND fate = 'kept'
