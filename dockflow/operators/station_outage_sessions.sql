-- Runs of not-renting reports per station, ended by the next renting report.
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
    SELECT DISTINCT station_id, reported_at, is_renting FROM silver
    WHERE station_id IS NOT NULL AND reported_at IS NOT NULL AND is_renting IS NOT NULL
),
counted AS (
    SELECT *, sum(CAST(is_renting AS INTEGER)) OVER (
        PARTITION BY station_id ORDER BY reported_at, is_renting ROWS UNBOUNDED PRECEDING) AS c
    FROM reports
),
runs AS (
    SELECT station_id, c, min(reported_at) AS started_at, count(*) AS n_reports
    FROM counted WHERE NOT is_renting GROUP BY ALL
),
renting AS (SELECT station_id, c, reported_at AS t FROM counted WHERE is_renting)
SELECT r.station_id, r.started_at, g.t AS ended_at, r.n_reports,
       CAST(epoch(g.t) - epoch(r.started_at) AS BIGINT) AS duration_seconds
FROM runs r LEFT JOIN renting g ON g.station_id = r.station_id AND g.c = r.c + 1
