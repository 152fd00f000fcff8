-- uses: ledger_entries
SELECT asset_type, data_type, symbol, status, count(*) AS n_entries, count(DISTINCT (freq, period_start)) AS n_units,
       coalesce(sum(n_rows), 0)::BIGINT AS n_rows, min(as_of) AS first_run, max(as_of) AS last_run
FROM (SELECT DISTINCT * FROM ledger_entries)
GROUP BY ALL
