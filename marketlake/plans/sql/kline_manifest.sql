-- uses: requested_units
SELECT u.asset_type, symbol, freq, strftime(period_start, '%Y-%m') AS month, epoch_ms(period_start) AS start_ms,
       epoch_ms(period_start + INTERVAL 1 MONTH) AS end_ms,
       period_start + INTERVAL 1 MONTH <= TIMESTAMP '2024-03-15 12:00:00' AS finished, category, freq_code,
       concat('category=' || category || '&', 'symbol=', symbol, '&interval=', freq_code,
              '&start=', start_ms, '&limit=1000') AS params
FROM (SELECT DISTINCT asset_type, symbol, freq, period_start FROM requested_units WHERE data_type = 'klines') AS u
JOIN frequencies USING (freq)
JOIN instrument_catalog AS c ON c.asset_type = u.asset_type AND c.id = u.symbol
