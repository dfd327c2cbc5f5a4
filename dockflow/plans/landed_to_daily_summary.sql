-- The daily summary over all polls and readings, with those that landed documents still hold.
WITH landed_readings AS (
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'weather'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
good AS (
    SELECT * FROM docs d
    WHERE json_valid(body) AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE b.year = d.year AND b.month = d.month AND b.day = d.day AND b.hour = d.hour)
),
parsed AS (SELECT year, month, day, hour, from_json(body, '{"cod":"BIGINT","name":"VARCHAR","id":"BIGINT","dt":"BIGINT","base":"VARCHAR","timezone":"BIGINT","visibility":"BIGINT","clouds":{"all":"BIGINT"},"wind":{"gust":"DOUBLE","deg":"BIGINT","speed":"DOUBLE"},"sys":{"sunset":"BIGINT","id":"BIGINT","sunrise":"BIGINT","country":"VARCHAR","type":"BIGINT"},"main":{"grnd_level":"BIGINT","pressure":"BIGINT","sea_level":"BIGINT","temp":"DOUBLE","temp_max":"DOUBLE","temp_min":"DOUBLE","humidity":"BIGINT","feels_like":"DOUBLE"},"coord":{"lat":"DOUBLE","lon":"DOUBLE"},"rain":{"1h":"DOUBLE","3h":"DOUBLE"},"snow":{"1h":"DOUBLE","3h":"DOUBLE"},"weather":[{"description":"VARCHAR","icon":"VARCHAR","main":"VARCHAR","id":"BIGINT"}]}') AS w FROM good)
SELECT w.cod, w.name, w.id, w.dt, w.base, w.timezone, w.visibility, w.clouds, w.wind, w.sys, w.main, w.coord,
       w.rain, w.snow, w.weather, year, month, day, hour,
       make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS ingest_date
FROM parsed
),
landed AS (
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'station_status'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
good AS (
    SELECT * FROM docs d
    WHERE json_valid(body) AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE b.year = d.year AND b.month = d.month AND b.day = d.day AND b.hour = d.hour)
),
records AS (
    SELECT year, month, day, hour, unnest(from_json(json_extract(body, '$.data.stations'), '[{"station_id":"VARCHAR","last_reported":"BIGINT","num_docks_available":"DOUBLE","num_docks_disabled":"DOUBLE","num_bikes_available":"DOUBLE","num_bikes_disabled":"DOUBLE","num_ebikes_available":"DOUBLE","num_scooters_available":"DOUBLE","num_scooters_unavailable":"DOUBLE","is_installed":"VARCHAR","is_renting":"VARCHAR","is_returning":"VARCHAR","vehicle_types_available":[{"vehicle_type_id":"VARCHAR","count":"BIGINT"}]}]')) AS r
    FROM good
)
SELECT r.station_id, r.last_reported, r.num_docks_available, r.num_docks_disabled, r.num_bikes_available,
       r.num_bikes_disabled, r.num_ebikes_available, r.num_scooters_available, r.num_scooters_unavailable,
       r.is_installed, r.is_renting, r.is_returning, r.vehicle_types_available, year, month, day, hour
FROM records
),
polls AS (
    SELECT
        date_trunc('hour', make_timestamp(last_reported * 1000000)) AS data_hour,
        station_id,
        CAST(round(num_bikes_available) AS BIGINT) AS bikes,
        CAST(round(num_ebikes_available) AS BIGINT) AS ebikes,
        CAST(round(num_docks_available) AS BIGINT) AS docks,
        CASE lower(trim(is_installed)) WHEN 'true' THEN true WHEN 'false' THEN false
             ELSE TRY_CAST(trim(is_installed) AS BIGINT) <> 0 END AS inst,
        CASE lower(trim(is_renting)) WHEN 'true' THEN true WHEN 'false' THEN false
             ELSE TRY_CAST(trim(is_renting) AS BIGINT) <> 0 END AS rent,
        CASE lower(trim(is_returning)) WHEN 'true' THEN true WHEN 'false' THEN false
             ELSE TRY_CAST(trim(is_returning) AS BIGINT) <> 0 END AS ret
    FROM (SELECT * FROM station_polls UNION ALL SELECT * FROM landed)
),
hourly AS (
    SELECT data_hour, station_id,
           avg(bikes) AS avg_bikes_available, avg(ebikes) AS avg_ebikes_available, avg(docks) AS avg_docks_available,
           bool_or(inst) AS is_installed, bool_or(rent) AS is_renting, bool_or(ret) AS is_returning
    FROM polls GROUP BY ALL
),
weather AS (
    SELECT date_trunc('hour', make_timestamp(dt * 1000000)) AS data_hour,
           main.temp AS temperature, main.feels_like AS feels_like_temperature, main.humidity AS humidity_pct,
           wind.speed AS wind_speed, weather[1].main AS weather_main, weather[1].description AS weather_description,
           coalesce(rain."1h", 0) AS rain_1h, coalesce(snow."1h", 0) AS snow_1h
    FROM (SELECT * FROM weather_readings UNION ALL BY NAME SELECT * FROM landed_readings) WHERE id = 5100001
),
hourly_table AS (
SELECT h.data_hour, h.station_id, h.avg_bikes_available, h.avg_ebikes_available, h.avg_docks_available,
       h.is_installed, h.is_renting, h.is_returning,
       w.temperature, w.feels_like_temperature, w.humidity_pct, w.wind_speed, w.weather_main, w.weather_description,
       w.rain_1h, w.snow_1h
FROM hourly h LEFT JOIN weather w ON h.data_hour = w.data_hour
)
SELECT date_trunc('day', data_hour) AS data_date, station_id,
       avg(avg_bikes_available) AS daily_avg_bikes_available,
       min(avg_bikes_available) AS daily_min_bikes_available,
       max(avg_bikes_available) AS daily_max_bikes_available,
       avg(avg_ebikes_available) AS daily_avg_ebikes_available,
       avg(temperature) AS daily_avg_temperature,
       max(rain_1h) AS daily_max_rain_1h,
       coalesce(max(rain_1h) > 0, false) AS was_raining
FROM hourly_table GROUP BY ALL
