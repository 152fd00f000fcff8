-- uses: ledger_entries
SELECT asset_type, data_type, symbol, freq, period_start, last_status, last_run,
       kept.status AS stored_status, kept.n_rows AS stored_rows, kept.as_of AS stored_at,
       count(DISTINCT as_of) FILTER (unsuccessful AND coalesce(as_of > kept.as_of, true)) AS n_failures
FROM (
    SELECT *, last_value(status) OVER unit AS last_status, last_value(as_of) OVER unit AS last_run,
           last_value(CASE WHEN stored THEN struct_pack(status, n_rows, as_of) END IGNORE NULLS) OVER unit AS kept
    FROM ledger_entries
    WINDOW unit AS (PARTITION BY asset_type, data_type, symbol, freq, period_start ORDER BY as_of, status,
        n_rows NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
GROUP BY ALL
