-- uses: stored_bars, current_rates
WITH closes AS (
    SELECT symbol, timestamp::DATE AS date, close FROM stored_bars
    WHERE asset_type = 'contract' AND freq = '1d' AND symbol LIKE '%USDT' AND on_grid AND isfinite(close) AND close > 0
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM closes
), ranked AS (
    SELECT a.symbol, d.date, a.close AS before, count(*) OVER (PARTITION BY d.date) AS n,
           row_number() OVER (PARTITION BY d.date ORDER BY a.close / b.close DESC, a.symbol) AS place
    FROM calendar AS d JOIN closes AS a ON a.date = d.date - 1 JOIN closes AS b ON b.date = d.date - 8 AND b.symbol = a.symbol
), held AS (
    SELECT *, (n + 4) // 5 AS n_per_side, if(place <= n_per_side, 0.5, -0.5)::DOUBLE / n_per_side AS weight
    FROM ranked
    WHERE n >= 2 AND (place <= n_per_side OR place > n - n_per_side)
), paid AS (
    SELECT symbol, timestamp::DATE AS date, sum(fundingrate) AS rate FROM current_rates WHERE isfinite(fundingrate) GROUP BY ALL
), days AS (
    SELECT date, coalesce(max(n_per_side), 0) AS n_per_side,
           coalesce(sum(abs(coalesce(weight, 0) - coalesce(old_weight, 0))), 0) AS traded,
           1 + coalesce(sum(weight * (coalesce(close / before - 1, 0) - coalesce(rate, 0))), 0) - 0.0005 * traded AS growth
    FROM calendar
    LEFT JOIN (
        SELECT * FROM held FULL JOIN (SELECT symbol, date + 1 AS date, weight AS old_weight FROM held) USING (symbol, date)
    ) USING (date)
    LEFT JOIN closes USING (symbol, date)
    LEFT JOIN paid USING (symbol, date)
    GROUP BY date
)
SELECT *, product(growth) OVER (ORDER BY date) AS equity FROM days
