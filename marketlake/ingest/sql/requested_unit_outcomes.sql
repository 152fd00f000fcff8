-- uses: requested_units, trade_day_outcomes, kline_month_outcomes
-- The status of a funding unit depends on workbooks, which SQL can't read, so it is left null.
SELECT request_id, u.asset_type, data_type, u.symbol, u.freq, u.period_start, coalesce(d.status, m.status) AS status
FROM requested_units AS u
LEFT JOIN (SELECT *, 'trades' AS data_type, date AS period_start FROM trade_day_outcomes) AS d
    USING (asset_type, data_type, symbol, period_start)
LEFT JOIN kline_month_outcomes AS m USING (asset_type, symbol, freq, period_start)
