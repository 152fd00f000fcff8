-- uses: stored_bars
WITH days AS (
    SELECT asset_type, symbol, date, freq, count(*) AS n_bars,
           [arg_min(open, timestamp), max(high), min(low), arg_max(close, timestamp), sum(volume), sum(turnover)] AS m
    FROM stored_bars WHERE complete AND on_grid GROUP BY ALL
), compared AS (
    SELECT asset_type, symbol, date, h.n_bars AS n_hours, d.m IS NULL AS no_daily,
           [['open', 'high', 'low', 'close', 'volume', 'turnover'][i] FOR i IN range(1, 7)
            IF abs(h.m[i] - d.m[i]) > 1e-6 * greatest(abs(h.m[i]), abs(d.m[i]))] AS names
    FROM (FROM days WHERE freq = '60m') AS h
    LEFT JOIN (FROM days WHERE freq = '1d') AS d USING (asset_type, symbol, date)
)
SELECT asset_type, symbol, date, n_hours,
       CASE WHEN no_daily THEN 'no_daily' WHEN n_hours < 24 THEN 'incomplete' WHEN len(names) > 0 THEN 'mismatch'
            ELSE 'match' END AS verdict,
       CASE WHEN verdict = 'mismatch' THEN array_to_string(names, ',') END AS differing
FROM compared
