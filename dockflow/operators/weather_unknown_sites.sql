-- Readings per site id that is null or not configured.
SELECT id, count(*) AS n_rows, count(DISTINCT dt) AS n_distinct_dt
FROM weather_readings
WHERE id IS NULL OR id NOT IN (SELECT city_id FROM weather_sites)
GROUP BY id
