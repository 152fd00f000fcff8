-- uses: usable_trades, contract_trades_ingest, frequencies
SELECT freq, symbol, time_bucket(width, event_time) AS timestamp,
       first(price ORDER BY event_time, trdmatchid NULLS FIRST, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, trdmatchid NULLS FIRST, price) AS close,
       sum(size) AS volume, sum(turnover) FILTER (isfinite(turnover)) AS turnover, count(*) AS n_trades,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'unchanged' END AS change
FROM (
    SELECT symbol, event_time, trdmatchid, price, size, turnover, false AS late FROM usable_trades
    WHERE asset_type = 'contract'
    UNION ALL
    SELECT symbol, event_time, trdmatchid, price, size, foreignnotional, true FROM contract_trades_ingest
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(size)
        AND size > 0
), frequencies
WHERE freq IN ('1d', '1w', '1M')
GROUP BY ALL
