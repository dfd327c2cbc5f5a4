-- Station ids equal up to case and surrounding white space.
WITH ids AS (
    SELECT station_id, lower(regexp_replace(station_id, '^\s+|\s+$', '', 'g')) AS normalized_id, count(*) AS n
    FROM station_polls WHERE station_id IS NOT NULL GROUP BY ALL
)
SELECT normalized_id, list_sort(list(station_id)) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM ids GROUP BY normalized_id HAVING count(*) > 1
