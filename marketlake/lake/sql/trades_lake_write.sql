-- uses: all_trades
SELECT asset_type, symbol, date, count(*) AS n_rows, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT trdmatchid) + count(DISTINCT id) AS n_ids
FROM all_trades
WHERE symbol <> '' AND event_time IS NOT NULL
GROUP BY ALL
