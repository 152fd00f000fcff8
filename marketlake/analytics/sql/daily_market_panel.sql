-- uses: listed_days, daily_closes, usable_trades, current_rates
WITH days AS (
    SELECT symbol, date, quote, close
    FROM listed_days LEFT JOIN (FROM daily_closes WHERE timestamp = date) USING (asset_type, symbol, date)
    WHERE asset_type = 'contract' AND date BETWEEN '2023-12-01' AND '2024-03-06'
)
SELECT symbol, date, quote, close, close / week_before AS growth_7d,
       CASE WHEN growth_7d IS NOT NULL
            THEN rank() OVER (PARTITION BY date ORDER BY growth_7d DESC NULLS LAST) END::INT AS growth_rank,
       coalesce(n_trades, 0) AS n_trades, coalesce(n_fundings, 0) AS n_fundings, last_funding
FROM days
LEFT JOIN (SELECT symbol, date + 7 AS date, close AS week_before FROM days) USING (symbol, date)
LEFT JOIN (SELECT symbol, date, count(*) AS n_trades FROM usable_trades WHERE asset_type = 'contract' GROUP BY ALL)
    USING (symbol, date)
LEFT JOIN (
    SELECT symbol, timestamp::DATE AS date, count(*) AS n_fundings, arg_max(fundingrate, timestamp) AS last_funding
    FROM current_rates WHERE isfinite(fundingrate) GROUP BY ALL
) USING (symbol, date)
