-- uses: kline_month_outcomes, stored_bars
WITH replaced AS (SELECT * FROM kline_month_outcomes WHERE status IN ('written', 'empty'))
SELECT asset_type, freq, symbol, timestamp, open, high, low, close, volume, turnover
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS period_start FROM stored_bars)
ANTI JOIN replaced USING (asset_type, symbol, freq, period_start)
UNION ALL
SELECT asset_type, freq, symbol, timestamp, open, high, low, close, volume, turnover
FROM fetched_bars SEMI JOIN replaced USING (asset_type, symbol, freq, period_start, as_of)
