-- uses: listed_days, judged_archives, ledger_entries
SELECT d.asset_type, d.symbol, d.date, min(archive_id) FILTER (sound) AS archive_id,
       arg_min(a.n_rows, archive_id) FILTER (sound) AS n_lines,
       CASE WHEN bool_or(l.stored) THEN 'skipped' WHEN n_lines > 0 THEN 'written' WHEN n_lines = 0 THEN 'empty'
            WHEN count(archive_id) = count(*) FILTER (http_status = 404) THEN 'missing' ELSE 'failed' END AS status
FROM (SELECT *, symbol || unnest(['', '_']) || date || '.csv.gz' AS file_name FROM listed_days) AS d
LEFT JOIN judged_archives AS a ON a.asset_type = d.asset_type AND a.file_name = d.file_name
LEFT JOIN ledger_entries AS l
    ON l.asset_type = d.asset_type AND l.symbol = d.symbol AND l.period_start = d.date AND l.data_type = 'trades'
GROUP BY d.asset_type, d.symbol, d.date
