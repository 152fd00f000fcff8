-- uses: fetched_bars
WITH pairs AS (
    SELECT *, lag(as_of) OVER (PARTITION BY asset_type, symbol, freq, period_start ORDER BY as_of) AS previous_as_of
    FROM judged_fetches WHERE sound QUALIFY previous_as_of IS NOT NULL
), newer AS (
    FROM pairs JOIN fetched_bars USING (asset_type, symbol, freq, period_start, as_of)
), older AS (
    FROM pairs JOIN (SELECT * RENAME (as_of AS previous_as_of) FROM fetched_bars)
        USING (asset_type, symbol, freq, period_start, previous_as_of)
)
SELECT asset_type, symbol, freq, period_start, as_of, timestamp, previous_as_of,
       CASE WHEN o.close IS NULL THEN 'added' WHEN n.close IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM newer AS n FULL JOIN older AS o USING (asset_type, symbol, freq, period_start, as_of, previous_as_of, timestamp)
WHERE [o.open, o.high, o.low, o.close, o.volume, o.turnover]
      IS DISTINCT FROM [n.open, n.high, n.low, n.close, n.volume, n.turnover]
