-- uses: judged_archives
WITH pairs AS (
    SELECT asset_type, regexp_extract(file_name, '(?s)^(.*?)_?\d{4}-\d\d-\d\d\.csv\.gz$', 1) AS symbol,
           try_cast(file_name[-17:-8] AS DATE) AS date,
           min(archive_id) OVER (PARTITION BY asset_type, symbol, date) AS first_id, archive_id AS later_id
    FROM judged_archives
    WHERE sound AND symbol <> '' AND date IS NOT NULL
), earlier AS (
    SELECT later_id, line FROM pairs JOIN archive_lines ON archive_id = first_id
), later AS (
    SELECT later_id, line FROM pairs JOIN archive_lines ON archive_id = later_id
)
SELECT pairs.*, count(*) FILTER (added) AS n_added, count(*) FILTER (NOT added) AS n_removed
FROM pairs JOIN (
    SELECT later_id, true AS added FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT later_id, false FROM (FROM earlier EXCEPT ALL FROM later)
) USING (later_id)
GROUP BY ALL
