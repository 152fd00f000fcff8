-- uses: usable_trades, frequencies
SELECT asset_type, freq, symbol, time_bucket(width, event_time) AS timestamp,
       first(price ORDER BY event_time, trdmatchid NULLS FIRST, id NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, trdmatchid NULLS FIRST, id NULLS FIRST, price) AS close,
       sum(size) AS volume, sum(turnover) AS turnover
FROM usable_trades, frequencies
GROUP BY ALL
