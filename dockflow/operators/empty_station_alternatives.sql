-- The nearest station with bikes for every empty station and hour, by comparing all pairs.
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
),
placed AS (
    SELECT h.*, radians(lat) AS lat, radians(lon) AS lon
    FROM hourly h LEFT JOIN directory USING (station_id)
    WHERE data_hour IS NOT NULL AND h.station_id IS NOT NULL
),
pairs AS (
    SELECT a.station_id, a.data_hour, b.station_id AS other, b.avg_bikes_available AS bikes,
           round(6371 * 2 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                 + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))), 6) AS km
    FROM placed a JOIN placed b ON a.data_hour = b.data_hour AND a.station_id <> b.station_id
    WHERE a.avg_bikes_available = 0 AND b.avg_bikes_available >= 1 AND a.lat + a.lon + b.lat + b.lon IS NOT NULL
),
best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id, data_hour ORDER BY km, other) = 1
)
SELECT station_id, data_hour, other AS alternative_station_id, km AS distance_km, bikes AS alternative_bikes
FROM placed LEFT JOIN best USING (station_id, data_hour) WHERE avg_bikes_available = 0
