-- uses: request_windows
SELECT *, unnest(CASE data_type
    WHEN 'trades' THEN generate_series(window_start::DATE, window_end::DATE, INTERVAL 1 DAY)
    WHEN 'klines' THEN generate_series(date_trunc('month', window_start), window_end, INTERVAL 1 MONTH)
    ELSE [NULL] END)::DATE AS period_start
FROM request_windows
