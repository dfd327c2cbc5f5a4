-- Silver weather: one flat row per loaded reading, precipitation defaulted to 0.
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
