-- uses: request_catalogs
SELECT request_id, min(pos)::INT AS pos, symbol, if(listed.id IS NULL, 'not_listed', 'other_quote') AS reason
FROM (SELECT *, generate_subscripts(symbols, 1) - 1 AS pos, unnest(symbols) AS symbol FROM load_requests) AS r
SEMI JOIN market_quotes AS q ON q.asset_type = r.asset_type AND coalesce(r.quote_currency, q.quote) = q.quote
ANTI JOIN request_catalogs AS c
    ON c.asset_type = r.asset_type AND c.quote IS NOT DISTINCT FROM r.quote_currency AND c.id = r.symbol
LEFT JOIN instrument_catalog AS listed ON listed.asset_type = r.asset_type AND listed.id = r.symbol
GROUP BY ALL
