-- uses: daily_returns
SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, corr(a.value, b.value) AS correlation
FROM daily_returns AS a JOIN daily_returns AS b USING (asset_type, timestamp)
WHERE asset_type = 'contract' AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 20 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
