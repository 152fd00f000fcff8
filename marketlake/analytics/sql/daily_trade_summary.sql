-- uses: usable_trades
SELECT asset_type, symbol, date, count(*) AS n_trades, sum(size) AS volume, sum(price * size) / sum(size) AS vwap,
       sum(price * held) / sum(held) AS twap, median(size) AS median_size
FROM (
    SELECT *, epoch_us(coalesce(lead(event_time) OVER day, date + 1)) - epoch_us(event_time) AS held
    FROM usable_trades
    WINDOW day AS (PARTITION BY asset_type, symbol, date ORDER BY event_time, price)
)
GROUP BY ALL
