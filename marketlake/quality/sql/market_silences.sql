-- uses: all_trades
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
FROM (
    SELECT asset_type, lag(event_time) OVER (PARTITION BY asset_type ORDER BY event_time) AS silent_from,
           event_time AS silent_until
    FROM all_trades WHERE symbol IS NOT NULL AND event_time IS NOT NULL
)
WHERE seconds >= 300
