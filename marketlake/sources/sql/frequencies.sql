-- The bar frequencies, finest first, with their request codes and widths.
SELECT * FROM (VALUES
    (1, '1m', '1', INTERVAL 1 MINUTE), (2, '5m', '5', INTERVAL 5 MINUTE), (3, '15m', '15', INTERVAL 15 MINUTE),
    (4, '30m', '30', INTERVAL 30 MINUTE), (5, '60m', '60', INTERVAL 1 HOUR), (6, '2h', '120', INTERVAL 2 HOUR),
    (7, '4h', '240', INTERVAL 4 HOUR), (8, '6h', '360', INTERVAL 6 HOUR), (9, '12h', '720', INTERVAL 12 HOUR),
    (10, '1d', 'D', INTERVAL 1 DAY), (11, '1w', 'W', INTERVAL 7 DAY), (12, '1M', 'M', INTERVAL 1 MONTH)
) AS listed (place, freq, freq_code, width)
