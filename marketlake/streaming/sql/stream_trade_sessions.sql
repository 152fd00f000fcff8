-- uses: usable_trades
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_trades,
       sum(size) AS volume, min(price) AS low, max(price) AS high
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no
    FROM (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol
            ORDER BY event_time) + INTERVAL 60 SECOND AS paused
        FROM usable_trades WHERE asset_type = 'contract'
    )
)
GROUP BY symbol, session_no
