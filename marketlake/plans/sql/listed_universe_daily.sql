-- uses: listed_days
SELECT asset_type, coalesce(quote, 'UNKNOWN') AS quote, date, count(*) AS n_listed,
       count(*) FILTER (start_date::DATE = date AND start_date > '2020-12-18') AS n_new,
       count(*) FILTER (end_date::DATE = date AND end_date < '2024-03-14 12:00:00') AS n_ending
FROM listed_days
GROUP BY ALL
