-- uses: current_rates, stored_bars
SELECT r.symbol, strftime(r.timestamp, '%Y-%m') AS month, count(*) AS n_settlements,
       sum(greatest(fundingrate, 0)) AS rate_paid, sum(greatest(-fundingrate, 0)) AS rate_received,
       count(open) AS n_priced,
       coalesce(sum(greatest(fundingrate, 0) * open), 0) AS cash_paid,
       coalesce(sum(greatest(-fundingrate, 0) * open), 0) AS cash_received
FROM current_rates AS r
LEFT JOIN (FROM stored_bars WHERE asset_type = 'contract' AND freq = '1d' AND isfinite(open) AND open > 0) AS b
    ON b.symbol = r.symbol AND b.timestamp = date_trunc('day', r.timestamp)
WHERE isfinite(fundingrate)
GROUP BY ALL
