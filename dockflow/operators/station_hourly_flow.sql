-- Changes between successive distinct reports of a station, summed per hour of the later one.
WITH reports AS (
    SELECT DISTINCT station_id, last_reported AS seconds, CAST(round(num_bikes_available) AS BIGINT) AS bikes
    FROM station_polls
    WHERE station_id IS NOT NULL AND last_reported <> 0 AND CAST(round(num_bikes_available) AS BIGINT) >= 0
),
changes AS (
    SELECT station_id, seconds, bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY seconds, bikes) AS change FROM reports
)
SELECT station_id, date_trunc('hour', make_timestamp(seconds * 1000000)) AS data_hour, count(*) AS n_changes,
       sum(greatest(-change, 0))::BIGINT AS bikes_taken, sum(greatest(change, 0))::BIGINT AS bikes_returned
FROM changes WHERE change IS NOT NULL GROUP BY ALL
