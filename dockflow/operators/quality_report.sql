-- The 23 declared checks over bronze, silver and gold: failing rows, or repeated values for key checks.
WITH silver_s AS (
SELECT
    make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT), 0, 0, 0) AS data_date,
    CAST(year AS BIGINT) AS year,
    CAST(month AS BIGINT) AS month,
    CAST(day AS BIGINT) AS day,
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
    CASE lower(trim(is_installed)) WHEN 'true' THEN true WHEN 'false' THEN false
         ELSE TRY_CAST(trim(is_installed) AS BIGINT) <> 0 END AS is_installed,
    CASE lower(trim(is_renting)) WHEN 'true' THEN true WHEN 'false' THEN false
         ELSE TRY_CAST(trim(is_renting) AS BIGINT) <> 0 END AS is_renting,
    CASE lower(trim(is_returning)) WHEN 'true' THEN true WHEN 'false' THEN false
         ELSE TRY_CAST(trim(is_returning) AS BIGINT) <> 0 END AS is_returning
FROM station_polls
),
silver_w AS (
SELECT
    make_timestamp(dt * 1000000) AS data_date,
    dt,
    CAST(year AS BIGINT) AS year,
    CAST(month AS BIGINT) AS month,
    CAST(day AS BIGINT) AS day,
    CAST(hour AS BIGINT) AS hour,
    id AS city_id,
    name AS city_name,
    timezone,
    visibility,
    main.temp AS temperature,
    main.feels_like AS feels_like_temperature,
    main.pressure AS pressure,
    main.humidity AS humidity_pct,
    wind.speed AS wind_speed,
    wind.deg AS wind_direction_deg,
    wind.gust AS wind_gust,
    clouds."all" AS cloudiness_pct,
    make_timestamp(sys.sunrise * 1000000) AS sunrise_ts,
    make_timestamp(sys.sunset * 1000000) AS sunset_ts,
    weather[1].main AS weather_main,
    weather[1].description AS weather_description,
    coalesce(rain."1h", 0) AS rain_1h,
    coalesce(rain."3h", 0) AS rain_3h,
    coalesce(snow."1h", 0) AS snow_1h,
    coalesce(snow."3h", 0) AS snow_3h
FROM weather_readings
),
hourly_table AS (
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
    SELECT date_trunc('day', data_hour) AS data_date, station_id,
           avg(avg_bikes_available) AS daily_avg_bikes_available
    FROM hourly_table GROUP BY ALL
),
checks AS (
    SELECT 'bronze_weather' AS table_name, 'not_null' AS check_name, 'dt' AS column_name, count(*) FILTER (WHERE dt IS NULL) AS n FROM weather_readings
    UNION ALL
    SELECT 'bronze_station_status', 'not_null', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM station_polls
    UNION ALL
    SELECT 'silver_weather', 'not_null', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'unique', 'dt', (SELECT count(*) FROM (SELECT dt FROM silver_w WHERE dt IS NOT NULL GROUP BY dt HAVING count(*) > 1))
    UNION ALL
    SELECT 'silver_weather', 'accepted_range', 'temperature', count(*) FILTER (WHERE temperature < -50 OR temperature > 60) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'not_null', 'rain_1h', count(*) FILTER (WHERE rain_1h IS NULL) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'accepted_range', 'rain_1h', count(*) FILTER (WHERE rain_1h < 0) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'not_null', 'rain_3h', count(*) FILTER (WHERE rain_3h IS NULL) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'accepted_range', 'rain_3h', count(*) FILTER (WHERE rain_3h < 0) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'not_null', 'snow_1h', count(*) FILTER (WHERE snow_1h IS NULL) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'accepted_range', 'snow_1h', count(*) FILTER (WHERE snow_1h < 0) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'not_null', 'snow_3h', count(*) FILTER (WHERE snow_3h IS NULL) FROM silver_w
    UNION ALL
    SELECT 'silver_weather', 'accepted_range', 'snow_3h', count(*) FILTER (WHERE snow_3h < 0) FROM silver_w
    UNION ALL
    SELECT 'silver_station_status', 'not_null', 'reported_at', count(*) FILTER (WHERE reported_at IS NULL) FROM silver_s
    UNION ALL
    SELECT 'silver_station_status', 'not_null', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM silver_s
    UNION ALL
    SELECT 'silver_station_status', 'accepted_range', 'bikes_available', count(*) FILTER (WHERE bikes_available < 0) FROM silver_s
    UNION ALL
    SELECT 'gold_station_weather_hourly', 'not_null', 'data_hour', count(*) FILTER (WHERE data_hour IS NULL) FROM hourly_table
    UNION ALL
    SELECT 'gold_station_weather_hourly', 'not_null', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM hourly_table
    UNION ALL
    SELECT 'gold_station_weather_hourly', 'unique_combination', 'data_hour,station_id', (SELECT count(*) FROM (SELECT data_hour,station_id FROM hourly_table GROUP BY data_hour,station_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'gold_station_weather_hourly', 'accepted_range', 'avg_bikes_available', count(*) FILTER (WHERE avg_bikes_available < 0) FROM hourly_table
    UNION ALL
    SELECT 'gold_daily_station_summary', 'not_null', 'data_date', count(*) FILTER (WHERE data_date IS NULL) FROM daily_table
    UNION ALL
    SELECT 'gold_daily_station_summary', 'not_null', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM daily_table
    UNION ALL
    SELECT 'gold_daily_station_summary', 'unique_combination', 'data_date,station_id', (SELECT count(*) FROM (SELECT data_date,station_id FROM daily_table GROUP BY data_date,station_id HAVING count(*) > 1))
)
SELECT table_name, check_name, column_name, CAST(n AS BIGINT) AS n_failures, n = 0 AS passed FROM checks
