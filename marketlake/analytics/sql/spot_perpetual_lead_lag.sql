-- uses: screened_trades
WITH closes AS (
    SELECT asset_type, symbol, date, epoch_us(event_time) // 60000000 AS minute_no,
           ln(last(price ORDER BY event_time, price)) AS log_close
    FROM screened_trades WHERE NOT outlier AND symbol LIKE '%USDT'
    GROUP BY ALL
), moves AS (
    SELECT later.*, later.log_close - earlier.log_close AS change
    FROM closes later JOIN closes earlier USING (asset_type, symbol, date)
    WHERE later.minute_no = earlier.minute_no + 1
), paired AS (
    SELECT symbol, (spot.minute_no - contract.minute_no)::INTEGER AS lag, contract.change AS x, spot.change AS y
    FROM moves contract JOIN moves spot USING (symbol, date)
    WHERE contract.asset_type = 'contract' AND spot.asset_type = 'spot'
), wanted AS (
    SELECT symbol, unnest(range(-3, 4))::INTEGER AS lag
    FROM (SELECT symbol FROM closes GROUP BY symbol HAVING count(DISTINCT asset_type) = 2)
)
SELECT symbol, lag, count(x) AS n_pairs, covar_pop(x, y) / nullif(sqrt(var_pop(x) * var_pop(y)), 0) AS correlation
FROM wanted LEFT JOIN paired USING (symbol, lag)
GROUP BY symbol, lag
