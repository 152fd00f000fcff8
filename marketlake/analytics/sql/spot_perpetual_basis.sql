-- uses: usable_trades
WITH spot AS (
    SELECT symbol, event_time, max(price) AS price FROM usable_trades WHERE asset_type = 'spot' GROUP BY ALL
)
SELECT symbol, hour, count(*) AS n_trades, count(ratio) AS n_matched, avg(ratio) AS mean_ratio,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (
    SELECT c.symbol, date_trunc('hour', c.event_time) AS hour,
           CASE WHEN s.event_time >= c.event_time - INTERVAL 60 SECOND THEN c.price / s.price END AS ratio
    FROM usable_trades AS c ASOF LEFT JOIN spot AS s ON c.symbol = s.symbol AND c.event_time >= s.event_time
    WHERE asset_type = 'contract' AND c.symbol LIKE '%USDT' AND c.symbol IN (SELECT symbol FROM spot)
)
GROUP BY ALL
