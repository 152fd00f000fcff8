-- uses: stored_bars
SELECT asset_type, freq, symbol, bucket AS timestamp, if(filled, close, open) AS open, if(filled, close, high) AS high,
       if(filled, close, low) AS low, close, if(filled, 0, volume) AS volume, if(filled, 0, turnover) AS turnover,
       filled
FROM (
    SELECT *, bucket > timestamp AS filled
    FROM (
        SELECT *, unnest(range(timestamp, coalesce(following, timestamp + width), width)) AS bucket
        FROM (
            SELECT *, lead(timestamp) OVER (PARTITION BY asset_type, freq, symbol ORDER BY timestamp) AS following
            FROM stored_bars WHERE on_grid AND complete AND close > 0
        )
    )
)
