-- uses: current_rates
SELECT symbol, min(previous) AS run_start, max(timestamp) AS run_end, interval_s, count(*) AS n_steps
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)
              - row_number() OVER (PARTITION BY symbol, interval_s ORDER BY timestamp) AS run
    FROM (
        SELECT *, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS previous,
               (epoch_us(timestamp) - epoch_us(previous)) // 1000000 AS interval_s
        FROM current_rates
    )
    WHERE previous IS NOT NULL
)
GROUP BY symbol, interval_s, run
