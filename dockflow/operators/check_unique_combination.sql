-- Repeated (data_hour, station_id) keys of the hourly table: an hour with k readings repeats each station k times.
WITH hourly AS (
    SELECT date_trunc('hour', make_timestamp(last_reported * 1000000)) AS data_hour, station_id
    FROM station_polls GROUP BY ALL
),
readings AS (
    SELECT date_trunc('hour', make_timestamp(dt * 1000000)) AS data_hour, count(*) AS k
    FROM weather_readings WHERE id = 5100001 GROUP BY ALL
)
SELECT h.data_hour, h.station_id, r.k AS n
FROM hourly h JOIN readings r ON h.data_hour = r.data_hour
WHERE r.k > 1
