-- uses: request_unknown_symbols, frequencies
WITH parsed AS (
    SELECT *, [job_start, job_end, call_start, call_end] AS texts,
           [CASE WHEN regexp_full_match(
                     t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                 THEN try_cast(regexp_extract(t, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
                      - if(t[-3] = ':' AND t[-6] IN ('+', '-'), ltrim(t[-6:], '+') || ':00', '00:00:00')::INTERVAL END
            FOR t IN texts] AS times,
           list_count(times) = list_count(texts) AS readable
    FROM load_requests
), bounded AS (
    SELECT *, CASE WHEN readable THEN coalesce(times[1], TIMESTAMP '2020-12-18') END AS job_from,
           CASE WHEN readable THEN least(times[2], TIMESTAMP '2024-03-14 12:00:00') END AS job_to,
           CASE WHEN readable THEN times[3] END AS call_from, CASE WHEN readable THEN times[4] END AS call_to
    FROM parsed
)
SELECT request_id,
       CASE WHEN NOT readable THEN 'bad_time'
            WHEN job_from > job_to THEN 'inverted_window'
            WHEN coalesce(r.asset_type, '') NOT IN ('spot', 'contract') THEN 'bad_market'
            WHEN quote_currency IS NOT NULL AND q.quote IS NULL THEN 'bad_quote'
            WHEN coalesce(data_type, '') NOT IN ('trades', 'klines', 'fundingrate') THEN 'bad_data_type'
            WHEN data_type = 'klines' AND coalesce(freq, '') NOT IN (SELECT freq FROM frequencies) THEN 'bad_freq'
            WHEN request_id IN (SELECT request_id FROM request_unknown_symbols) THEN 'unknown_symbol'
            ELSE 'ok' END AS verdict,
       job_from, job_to, call_from, call_to
FROM bounded AS r LEFT JOIN market_quotes AS q ON q.asset_type = r.asset_type AND q.quote = r.quote_currency
