SELECT 'spot' AS asset_type,
       unnest(['EUR', 'BRL', 'PLN', 'TRY', 'SOL', 'BTC', 'ETH', 'DAI', 'BRZ', 'USDT', 'USDC', 'USDE']) AS quote
UNION ALL
SELECT 'contract', unnest(['USD', 'USDT', 'USDC', 'FUTURE'])
