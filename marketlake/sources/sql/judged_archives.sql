-- uses: archive_lines
SELECT archive_id, asset_type, file_name, http_status, coalesce(n_rows, 0) AS n_rows,
       coalesce(http_status = 200 AND body IS NOT NULL AND coalesce(n_bad, 0) = 0, false) AS sound
FROM trade_archives
LEFT JOIN (SELECT archive_id, count(*) AS n_rows, count(reason) AS n_bad FROM archive_lines GROUP BY ALL)
    USING (archive_id)
WHERE asset_type IN ('spot', 'contract')
