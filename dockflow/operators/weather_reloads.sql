-- Readings of one site and observation time loaded more than once.
SELECT id AS city_id, dt, count(*) AS n_loads, count(DISTINCT ingest_date) AS n_load_days,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM weather_readings
WHERE id IS NOT NULL AND dt IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
