-- uses: usable_trades
SELECT symbol, window_end, last(price ORDER BY event_time, price) AS last_price, max(price) AS high, min(price) AS low,
       sum(size) AS volume, count(*) AS n_trades
FROM (SELECT *, date_trunc('hour', event_time) + to_hours(unnest(range(1, 25))) AS window_end FROM usable_trades)
WHERE asset_type = 'contract'
GROUP BY ALL
