-- Each distinct page with its month's bounds and its records, null without a list.
SELECT asset_type, symbol, freq, period_start, make_timestamp(epoch_us(as_of)) AS as_of, page_no,
       epoch_ms(date_trunc('month', period_start)) AS month_start,
       epoch_ms(date_trunc('month', period_start) + INTERVAL 1 MONTH) AS month_end,
       CASE WHEN json_type(document, '$.result.list') = 'ARRAY' THEN document -> '$.result.list[*]' END AS records
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, '{}') AS document FROM kline_pages)
