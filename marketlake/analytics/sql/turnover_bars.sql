-- uses: usable_trades
SELECT symbol, (earlier // 5000000000000)::BIGINT AS bar_no, min(event_time) AS first_time,
       max(event_time) AS last_time,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(size) AS volume, sum(value) / 1e8 AS turnover, count(*) AS n_trades
FROM (
    SELECT *, row_number() OVER tape AS place, sum(value) OVER (tape ROWS UNBOUNDED PRECEDING) - value AS earlier
    FROM (
        SELECT *, (turnover::VARCHAR::DECIMAL(24, 8) * 100000000)::HUGEINT AS value FROM usable_trades
        WHERE asset_type = 'contract' AND symbol LIKE '%USDT' AND turnover > 0 AND turnover < 1e15
    )
    WINDOW tape AS (PARTITION BY symbol ORDER BY event_time, trdmatchid NULLS FIRST, price, size, value)
)
GROUP BY ALL
