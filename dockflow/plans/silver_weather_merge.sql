-- One row per (city_id, dt): latest load, latest folder hour, smallest temperature, smallest description.
WITH silver_w AS (
    SELECT make_timestamp(dt * 1000000) AS data_date, dt, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
           CAST(day AS BIGINT) AS day, CAST(hour AS BIGINT) AS hour, id AS city_id, name AS city_name,
           main.temp AS temperature, main.feels_like AS feels_like_temperature, main.humidity AS humidity_pct,
           wind.speed AS wind_speed, weather[1].main AS weather_main, weather[1].description AS weather_description,
           coalesce(rain."1h", 0) AS rain_1h, coalesce(rain."3h", 0) AS rain_3h,
           coalesce(snow."1h", 0) AS snow_1h, coalesce(snow."3h", 0) AS snow_3h, ingest_date
    FROM weather_readings
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_id, dt
        ORDER BY ingest_date DESC NULLS LAST, year DESC, month DESC, day DESC, hour DESC,
                 temperature ASC NULLS LAST, weather_description ASC NULLS LAST) AS rn
    FROM silver_w WHERE city_id IS NOT NULL AND dt IS NOT NULL
)
SELECT city_id, dt, data_date, city_name, temperature, feels_like_temperature, humidity_pct, wind_speed,
       weather_main, weather_description, rain_1h, rain_3h, snow_1h, snow_3h
FROM ranked WHERE rn = 1
