-- uses: daily_closes
SELECT f.symbol, f.timestamp, base, expiry, (expiry - f.date)::INT AS days_left, f.close / p.close AS price_ratio,
       (price_ratio - 1) * 365 / days_left AS annual_basis
FROM (
    SELECT *, split_part(symbol, '-', 1) AS base,
           try_strptime(symbol[-7:-3] || '20' || symbol[-2:], '%d%b%Y')::DATE AS expiry
    FROM daily_closes WHERE regexp_full_match(symbol, '[^-]+-\d\d[A-Z]{3}\d\d')
) AS f
JOIN daily_closes AS p ON p.asset_type = f.asset_type AND p.symbol = base || 'USDT' AND p.timestamp = f.timestamp
WHERE f.asset_type = 'contract' AND days_left > 0
