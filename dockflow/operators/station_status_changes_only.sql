-- Reports that differ from the station's previous report, in report order.
WITH silver AS (
    SELECT
        make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT), 0, 0, 0) AS data_date,
        CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS BIGINT) AS day,
        CAST(hour AS BIGINT) AS hour,
        make_timestamp(last_reported * 1000000) AS reported_at,
        station_id,
        CAST(round(num_docks_available) AS BIGINT) AS docks_available,
        CAST(round(num_docks_disabled) AS BIGINT) AS docks_disabled,
        CAST(round(num_bikes_available) AS BIGINT) AS bikes_available,
        CAST(round(num_bikes_disabled) AS BIGINT) AS bikes_disabled,
        coalesce(CAST(round(num_scooters_available) AS BIGINT), 0) AS scooters_available,
        coalesce(CAST(round(num_scooters_unavailable) AS BIGINT), 0) AS scooters_unavailable,
        CAST(round(num_ebikes_available) AS BIGINT) AS ebikes_available,
        CASE lower(trim(is_installed)) WHEN 'true' THEN true WHEN 'false' THEN false ELSE TRY_CAST(trim(is_installed) AS BIGINT) <> 0 END AS is_installed,
        CASE lower(trim(is_renting)) WHEN 'true' THEN true WHEN 'false' THEN false ELSE TRY_CAST(trim(is_renting) AS BIGINT) <> 0 END AS is_renting,
        CASE lower(trim(is_returning)) WHEN 'true' THEN true WHEN 'false' THEN false ELSE TRY_CAST(trim(is_returning) AS BIGINT) <> 0 END AS is_returning
    FROM station_polls
),
reports AS (
    SELECT DISTINCT station_id, reported_at, bikes_available, ebikes_available, docks_available,
           is_installed, is_renting, is_returning
    FROM silver WHERE station_id IS NOT NULL AND reported_at IS NOT NULL
),
ordered AS (
    SELECT *,
           lag(reported_at) OVER w AS prev_reported_at,
           lag(bikes_available) OVER w AS pb, lag(ebikes_available) OVER w AS pe, lag(docks_available) OVER w AS pd,
           lag(is_installed) OVER w AS pi, lag(is_renting) OVER w AS pr, lag(is_returning) OVER w AS pt
    FROM reports
    WINDOW w AS (PARTITION BY station_id ORDER BY reported_at, bikes_available NULLS FIRST,
                 docks_available NULLS FIRST, ebikes_available NULLS FIRST, is_installed NULLS FIRST,
                 is_renting NULLS FIRST, is_returning NULLS FIRST)
)
SELECT station_id, reported_at, bikes_available, ebikes_available, docks_available,
       is_installed, is_renting, is_returning, prev_reported_at
FROM ordered
WHERE prev_reported_at IS NULL
   OR bikes_available IS DISTINCT FROM pb OR ebikes_available IS DISTINCT FROM pe
   OR docks_available IS DISTINCT FROM pd OR is_installed IS DISTINCT FROM pi
   OR is_renting IS DISTINCT FROM pr OR is_returning IS DISTINCT FROM pt
