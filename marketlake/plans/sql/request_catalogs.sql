-- uses: instrument_catalog, instruments_by_quote
SELECT asset_type, NULL AS quote, id, start_date, end_date FROM instrument_catalog
UNION ALL
SELECT asset_type, quote, id, start_date, end_date FROM instruments_by_quote
