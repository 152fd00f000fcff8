-- uses: trade_manifest
SELECT asset_type, symbol, date,
       CASE WHEN bool_or(came) THEN 'landed' WHEN count(archive_id) = count(*) FILTER (http_status = 404) THEN 'missing'
            ELSE 'failed' END AS status,
       min(archive_id) FILTER (came) AS archive_id, arg_min(strlen(body), archive_id) FILTER (came) AS n_bytes,
       arg_min(sha256(body), archive_id) FILTER (came) AS sha256
FROM (SELECT asset_type, symbol, date, symbol || unnest(['', '_']) || date || '.csv.gz' AS file_name
    FROM trade_manifest)
LEFT JOIN (SELECT *, http_status = 200 AND body IS NOT NULL AS came FROM trade_archives) USING (asset_type, file_name)
GROUP BY ALL
