-- uses: stored_bars
SELECT asset_type, freq, symbol, timestamp, strftime(timestamp, '%Y-%m') AS month,
       row_number() OVER (PARTITION BY asset_type, freq, symbol, month ORDER BY timestamp) - 1 AS row_no, close
FROM stored_bars
WHERE width IS NOT NULL AND asset_type <> '' AND symbol <> ''
