SELECT symbol, make_timestamp(millis // 60000 * 60000000) AS timestamp,
       first(price ORDER BY millis, id NULLS FIRST, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY millis, id NULLS FIRST, price) AS close,
       sum(volume) AS volume, sum(price * volume) AS turnover, count(*) AS n_trades
FROM (SELECT DISTINCT * RENAME (timestamp AS millis) FROM spot_trades)
WHERE millis >= 946684800000 AND millis < 4102444800000 AND isfinite(price) AND price > 0 AND isfinite(volume)
    AND volume > 0
GROUP BY ALL
