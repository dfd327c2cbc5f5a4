-- Daily summaries rolled up to days and a grand total.
WITH hourly_table AS (
WITH polls AS (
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
    FROM station_polls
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
    FROM weather_readings WHERE id = 5100001
)
SELECT h.data_hour, h.station_id, h.avg_bikes_available, h.avg_ebikes_available, h.avg_docks_available,
       h.is_installed, h.is_renting, h.is_returning,
       w.temperature, w.feels_like_temperature, w.humidity_pct, w.wind_speed, w.weather_main, w.weather_description,
       w.rain_1h, w.snow_1h
FROM hourly h LEFT JOIN weather w ON h.data_hour = w.data_hour
),
daily_table AS (
WITH hourly_table AS (
WITH polls AS (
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
    FROM station_polls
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
    FROM weather_readings WHERE id = 5100001
)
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
)
SELECT CASE grouping(data_date, station_id) WHEN 0 THEN 'station_day' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       data_date, station_id, count(*) AS n_rows, avg(daily_avg_bikes_available) AS avg_bikes,
       count(*) FILTER (WHERE was_raining) AS rainy_rows
FROM daily_table GROUP BY ROLLUP (data_date, station_id)
