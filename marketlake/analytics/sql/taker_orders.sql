-- uses: usable_trades
SELECT asset_type, symbol, event_time, side, count(*) AS n_fills, count(DISTINCT price) AS n_levels, sum(size) AS size,
       sum(price * size) / sum(size) AS vwap, min(price) AS low, max(price) AS high
FROM usable_trades
WHERE side IS NOT NULL
GROUP BY ALL
