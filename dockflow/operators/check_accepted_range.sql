-- Silver weather rows whose temperature lies outside -50..60; nulls pass.
SELECT dt, id AS city_id, main.temp AS temperature
FROM weather_readings WHERE main.temp < -50 OR main.temp > 60
