-- uses: daily_closes
SELECT asset_type, symbol, timestamp, ln(close / previous) AS value
FROM daily_closes
JOIN (SELECT asset_type, symbol, timestamp + INTERVAL 1 DAY AS timestamp, close AS previous FROM daily_closes)
    USING (asset_type, symbol, timestamp)
