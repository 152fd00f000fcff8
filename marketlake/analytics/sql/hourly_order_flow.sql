-- uses: usable_trades
SELECT *, buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
       sum(buy_volume) OVER history AS total_buy, sum(sell_volume) OVER history AS total_sell
FROM (
    SELECT asset_type, symbol, date_trunc('hour', event_time) AS hour, sum(if(side = 'buy', size, 0)) AS buy_volume,
           sum(if(side = 'sell', size, 0)) AS sell_volume, sum(if(side IS NULL, size, 0)) AS unknown_volume
    FROM usable_trades GROUP BY ALL
)
WINDOW history AS (PARTITION BY asset_type, symbol ORDER BY hour)
