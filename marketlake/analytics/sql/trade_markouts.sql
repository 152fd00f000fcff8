-- uses: screened_trades
WITH sound AS (
    SELECT * FROM screened_trades WHERE asset_type = 'contract' AND NOT outlier
), probes AS (
    SELECT *, event_time + to_seconds(horizon_s) AS due
    FROM (SELECT *, unnest([1, 10, 60, 300]) AS horizon_s FROM sound WHERE side IS NOT NULL)
)
SELECT p.symbol, side, horizon_s, count(*) AS n_trades, count(*) FILTER (l.event_time > p.event_time) AS n_matched,
       sum(size * l.price / p.price) FILTER (l.event_time > p.event_time)
       / sum(size) FILTER (l.event_time > p.event_time) AS price_ratio
FROM probes AS p
ASOF JOIN (SELECT symbol, event_time, max(price) AS price FROM sound GROUP BY ALL) AS l
    ON p.symbol = l.symbol AND p.due >= l.event_time
GROUP BY ALL
