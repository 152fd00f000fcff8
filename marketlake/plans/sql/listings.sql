-- uses: catalog_entry_audit
SELECT *, greatest(available_since, TIMESTAMP '2020-12-18') AS start_date,
       least(available_to, TIMESTAMP '2024-03-14 12:00:00') AS end_date,
       nullif(CASE type WHEN 'spot' THEN regexp_extract(id, '(USDT|USDC|USDE|EUR|BRL|PLN|TRY|SOL|BTC|ETH|DAI|BRZ)$')
                        WHEN 'perpetual' THEN regexp_extract(id, '(USDT|USD|PERP)$') END, '') AS suffix,
       left(id, length(id) - length(suffix)) AS base,
       CASE WHEN type = 'future' THEN 'FUTURE' WHEN suffix = 'PERP' THEN 'USDC' ELSE suffix END AS quote
FROM catalog_entry_audit
WHERE fate IN ('kept', 'superseded')
