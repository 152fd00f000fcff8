-- uses: listings, market_quotes
SELECT asset_type, quote, id, base, start_date, end_date
FROM listings JOIN market_quotes USING (asset_type, quote)
QUALIFY row_number() OVER (PARTITION BY asset_type, quote, id ORDER BY doc_id DESC, pos DESC) = 1
