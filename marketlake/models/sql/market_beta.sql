-- uses: daily_returns
SELECT symbol, count(*) AS n_days, regr_intercept(value, market) AS alpha, regr_slope(value, market) AS beta,
       regr_r2(value, market) AS r_squared
FROM (
    SELECT *, avg(value) OVER (PARTITION BY timestamp) AS market
    FROM daily_returns WHERE asset_type = 'contract' AND symbol LIKE '%USDT'
)
GROUP BY ALL
HAVING count(*) >= 20 AND min(value) < max(value) AND min(market) < max(market)
