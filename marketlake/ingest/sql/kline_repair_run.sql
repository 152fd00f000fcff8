-- uses: kline_gaps, kline_quality_audit, stored_months, fetched_bars
WITH flaws AS (
    SELECT asset_type, symbol, freq, coalesce(missing, timestamp) AS start, gap_start,
           date_trunc('month', start)::DATE AS period_start
    FROM (
        SELECT *, unnest(range(gap_start, gap_end, width)) AS missing FROM kline_gaps JOIN frequencies USING (freq)
        UNION ALL BY NAME
        SELECT DISTINCT * EXCLUDE (rule) FROM kline_quality_audit JOIN frequencies USING (freq)
    )
), damaged AS (
    SELECT asset_type, symbol, freq, period_start, count(DISTINCT gap_start) AS n_gaps,
           count(*) - count(gap_start) AS n_broken, count(*) AS damage_before
    FROM flaws
    GROUP BY ALL
), newer AS (
    SELECT asset_type, symbol, freq, period_start, max(as_of) FILTER (sound) AS as_of, count(*) AS n_fetches
    FROM judged_fetches LEFT JOIN stored_months USING (asset_type, symbol, freq, period_start)
    WHERE stored_at IS NULL OR as_of > stored_at
    GROUP BY ALL
), offered AS (
    SELECT asset_type, symbol, freq, period_start, timestamp AS start,
           timestamp = time_bucket(width, timestamp) AND isfinite(open + high + low + close + volume + turnover)
           AND low > 0 AND least(open, close) >= low AND greatest(open, close) <= high
           AND least(volume, turnover) >= 0 AS good
    FROM fetched_bars JOIN newer USING (asset_type, symbol, freq, period_start, as_of) JOIN frequencies USING (freq)
), wanted AS (
    SELECT asset_type, symbol, freq, start, date_trunc('month', start)::DATE AS period_start,
           f.period_start IS NULL AS was_good
    FROM (
        SELECT asset_type, symbol, freq, timestamp AS start FROM stored_bars WHERE on_grid
        UNION
        SELECT asset_type, symbol, freq, start FROM flaws WHERE gap_start IS NOT NULL
    ) LEFT JOIN flaws AS f USING (asset_type, symbol, freq, start)
), compared AS (
    SELECT asset_type, symbol, freq, period_start, count(good) AS n_bars,
           count(*) FILTER (good IS NOT TRUE) AS damage_left, count(*) FILTER (was_good AND good IS NOT TRUE) AS n_lost
    FROM wanted FULL JOIN offered USING (asset_type, symbol, freq, period_start, start)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN asset_type <> 'spot' AND NOT regexp_matches(symbol, '(USDT|USDC|PERP|USD)$')
            THEN 'the symbol belongs to no category'
        WHEN n_fetches IS NULL THEN NULL
        WHEN as_of IS NULL THEN 'no sound fetch came'
        WHEN coalesce(n_bars, 0) = 0 THEN 'the fetch has no bars'
        WHEN n_lost > 0 THEN 'the fetch lacks sound bars that are stored'
        WHEN damage_left >= damage_before THEN 'the fetch is no better than what is stored' END AS error
    FROM damaged
    LEFT JOIN newer USING (asset_type, symbol, freq, period_start)
    LEFT JOIN compared USING (asset_type, symbol, freq, period_start)
)
SELECT asset_type, symbol, freq, period_start, n_gaps, n_broken,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN n_fetches IS NULL THEN 'missing' ELSE 'written' END AS status,
       CASE WHEN status = 'written' THEN n_bars END AS n_rows,
       damage_before, if(status = 'written', damage_left, damage_before) AS damage_after, error
FROM judged
