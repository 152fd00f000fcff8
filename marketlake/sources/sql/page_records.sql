-- uses: listed_pages
SELECT *, CASE WHEN regexp_full_match(record[1], '[+-]?[0-9]+') THEN try_cast(record[1] AS BIGINT) END AS start,
       start IS NOT NULL AND len(record) = 7
       AND len([v FOR v IN record IF regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')]) = 7
           AS well_formed
FROM (
    SELECT * EXCLUDE (records), (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) ->> '$[*]' AS record
    FROM listed_pages
)
