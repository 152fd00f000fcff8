-- uses: all_trades
SELECT symbol, lag(id) OVER numbers + 1 AS first_missing, id - 1 AS last_missing, id - first_missing AS n_missing,
       lag(time) OVER numbers AS time_before, time AS time_after
FROM (SELECT symbol, id, min(event_time) AS time FROM all_trades WHERE id IS NOT NULL GROUP BY ALL)
WINDOW numbers AS (PARTITION BY symbol ORDER BY id)
QUALIFY n_missing > 0
