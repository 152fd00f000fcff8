-- uses: ledger_entries, instrument_catalog
SELECT asset_type, symbol, data_type, freq,
       max(least(as_of, period_start + CASE data_type WHEN 'trades' THEN INTERVAL 1 DAY
                                                      WHEN 'klines' THEN INTERVAL 1 MONTH END))
           FILTER (stored) AS stored_until,
       max(as_of) FILTER (unsuccessful) AS last_failure, end_date AS published_until,
       greatest(date_sub('hour', greatest(stored_until, start_date), end_date), 0) AS hours_behind
FROM (SELECT *, id AS symbol, unnest(['trades', 'klines', 'fundingrate']) AS data_type FROM instrument_catalog)
LEFT JOIN ledger_entries USING (asset_type, symbol, data_type)
WHERE start_date <= end_date
  AND (status IS NOT NULL OR data_type <> 'fundingrate' OR asset_type = 'contract' AND type = 'perpetual')
GROUP BY asset_type, symbol, data_type, freq, start_date, end_date
