-- uses: screened_trades
SELECT symbol, count(*) AS n_hours, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       regr_r2(y, x) AS r_squared
FROM (
    SELECT symbol, date_trunc('hour', event_time), sum(if(side = 'buy', size, -size)) / sum(size) AS x,
           ln(first(price ORDER BY event_time DESC, price DESC) / first(price ORDER BY event_time, price DESC)) AS y
    FROM screened_trades
    WHERE asset_type = 'contract' AND NOT outlier AND side IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT event_time) > 1
)
GROUP BY ALL
HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y)
