-- Per folder day, polls whose report day is missing, earlier or later.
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
)
SELECT CAST(data_date AS DATE) AS data_date, count(*) AS n_polls,
       count(*) FILTER (WHERE reported_at IS NULL) AS n_no_report,
       count(*) FILTER (WHERE CAST(reported_at AS DATE) < CAST(data_date AS DATE)) AS n_earlier_day,
       count(*) FILTER (WHERE CAST(reported_at AS DATE) > CAST(data_date AS DATE)) AS n_later_day
FROM silver GROUP BY 1
