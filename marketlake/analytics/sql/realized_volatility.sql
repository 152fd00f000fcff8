-- uses: screened_trades
SELECT asset_type, symbol, date, count(*) AS n_returns, sqrt(sum(move * move)) AS realized_vol,
       max(abs(move)) AS largest_move
FROM (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY asset_type, symbol, date ORDER BY bucket)) AS move
    FROM (
        SELECT asset_type, symbol, date, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket,
               last(price ORDER BY event_time, price) AS price
        FROM screened_trades WHERE NOT outlier GROUP BY ALL
    )
)
WHERE move IS NOT NULL
GROUP BY ALL
