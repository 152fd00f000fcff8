-- uses: requested_units
SELECT asset_type, symbol, date, symbol || if(asset_type = 'spot', '_', '') || date || '.csv.gz' AS file_name,
       'https://archive.example/' || if(asset_type = 'spot', 'spot/', 'trading/') || symbol || '/' || file_name AS url,
       n_requests
FROM (
    SELECT asset_type, symbol, period_start AS date, count(*) AS n_requests
    FROM requested_units WHERE data_type = 'trades' GROUP BY ALL
)
