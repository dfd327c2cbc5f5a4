-- Bikes against capacity of the listed stations per region and hour.
WITH hourly AS (
    SELECT date_trunc('hour', make_timestamp(last_reported * 1000000)) AS data_hour, station_id,
           avg(CAST(round(num_bikes_available) AS BIGINT)) AS avg_bikes_available
    FROM station_polls GROUP BY ALL
),
listed AS (
    SELECT poll_ts, object_name, j.key::INT AS pos, j.value AS r
    FROM feed_documents, json_each(CASE WHEN json_valid(body) THEN body END, '$.data.stations') j
    WHERE feed = 'station_information' AND json_valid(body)
),
named AS (
    SELECT poll_ts, object_name, j.key::INT AS pos, j.value ->> 'region_id' AS region_id, j.value ->> 'name' AS region_name
    FROM feed_documents, json_each(CASE WHEN json_valid(body) THEN body END, '$.data.regions') j
    WHERE feed = 'system_regions' AND json_valid(body)
),
regions AS (
    SELECT region_id, region_name FROM named WHERE region_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY poll_ts DESC, object_name, pos) = 1
),
directory AS (
    SELECT r ->> 'station_id' AS station_id, r ->> 'name' AS name, r ->> 'short_name' AS short_name,
           (r ->> 'lat')::DOUBLE AS lat, (r ->> 'lon')::DOUBLE AS lon, (r ->> 'capacity')::DOUBLE::BIGINT AS capacity,
           r ->> 'region_id' AS region_id, region_name, poll_ts AS last_listed_at
    FROM listed LEFT JOIN regions ON regions.region_id = r ->> 'region_id'
    WHERE r ->> 'station_id' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r ->> 'station_id' ORDER BY poll_ts DESC, listed.object_name, listed.pos) = 1
)
SELECT data_hour, region_id, any_value(region_name) AS region_name, count(*) AS n_stations, sum(avg_bikes_available) AS bikes,
       sum(capacity)::BIGINT AS capacity, sum(avg_bikes_available) / sum(capacity) AS occupancy
FROM hourly JOIN directory USING (station_id)
WHERE data_hour IS NOT NULL AND avg_bikes_available IS NOT NULL AND capacity > 0
GROUP BY data_hour, region_id
