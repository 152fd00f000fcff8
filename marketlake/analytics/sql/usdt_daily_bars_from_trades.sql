-- uses: usable_trades, instruments_by_quote
SELECT symbol, date::TIMESTAMP AS timestamp, first(price ORDER BY event_time, trdmatchid NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY event_time, trdmatchid NULLS FIRST, price) AS close,
       sum(size) AS volume, sum(turnover) AS turnover
FROM usable_trades AS t JOIN instruments_by_quote AS c ON c.asset_type = t.asset_type AND c.id = t.symbol
WHERE t.asset_type = 'contract' AND quote = 'USDT' AND event_time >= '2024-01-01'
  AND event_time BETWEEN start_date AND end_date
GROUP BY ALL
