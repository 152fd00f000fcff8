-- uses: ledger_entries
SELECT asset_type, symbol, freq, period_start, max(as_of) AS stored_at,
       max(as_of) >= if(freq = '1w', date_trunc('week', last_day(period_start) + 7),
           last_day(period_start) + 1) AS final
FROM ledger_entries
WHERE data_type = 'klines' AND stored
GROUP BY asset_type, symbol, freq, period_start
