-- uses: trade_manifest, ledger_entries
SELECT asset_type, symbol, date, count(DISTINCT as_of) FILTER (unsuccessful) AS n_attempts,
       max(as_of) FILTER (unsuccessful) AS last_attempt
FROM trade_manifest
LEFT JOIN (SELECT *, period_start AS date FROM ledger_entries WHERE data_type = 'trades')
    USING (asset_type, symbol, date)
GROUP BY ALL
HAVING count(*) FILTER (stored) = 0
