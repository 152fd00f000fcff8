-- uses: requested_units, stored_months
SELECT DISTINCT asset_type, symbol, freq, period_start,
       if(freq = '1w', date_trunc('week', last_day(period_start) + 7),
           last_day(period_start) + 1)::TIMESTAMP AS final_at,
       stored_at,
       CASE WHEN stored_at IS NULL THEN 'never_stored' WHEN final_at > '2024-03-15 12:00:00' THEN 'open'
            ELSE 'stale' END AS reason
FROM requested_units LEFT JOIN stored_months USING (asset_type, symbol, freq, period_start)
WHERE data_type = 'klines' AND final IS NOT TRUE
