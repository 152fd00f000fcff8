-- uses: request_validation
SELECT request_id, c.id AS symbol, r.asset_type, data_type, CASE WHEN data_type = 'klines' THEN freq END AS freq,
       greatest(job_from, call_from, start_date) AS window_start, least(job_to, call_to, end_date) AS window_end
FROM load_requests AS r
JOIN request_validation USING (request_id)
JOIN request_catalogs AS c ON c.asset_type = r.asset_type AND c.quote IS NOT DISTINCT FROM r.quote_currency
WHERE verdict = 'ok' AND (coalesce(len(symbols), 0) = 0 OR list_contains(symbols, c.id)) AND window_start <= window_end
