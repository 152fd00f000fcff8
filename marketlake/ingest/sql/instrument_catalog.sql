-- uses: listings
SELECT asset_type, id, type, start_date, end_date, base, quote,
       CASE WHEN asset_type = 'spot' THEN 'spot' WHEN right(id, 4) IN ('USDT', 'USDC', 'PERP') THEN 'linear'
            WHEN right(id, 3) = 'USD' THEN 'inverse' END AS category
FROM listings
WHERE fate = 'kept'
