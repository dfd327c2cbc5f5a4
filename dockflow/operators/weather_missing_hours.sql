-- Hours of the network site from 2026-02-20 to 2026-03-11 with a reading count other than one.
WITH grid AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-02-20 00:00:00', TIMESTAMP '2026-03-10 23:00:00', INTERVAL 1 HOUR)) AS data_hour
),
counts AS (
    SELECT date_trunc('hour', make_timestamp(dt * 1000000)) AS data_hour, count(*) AS n
    FROM weather_readings WHERE id = 5100001 AND dt IS NOT NULL GROUP BY 1
)
SELECT g.data_hour, coalesce(c.n, 0) AS n_readings
FROM grid g LEFT JOIN counts c ON g.data_hour = c.data_hour
WHERE coalesce(c.n, 0) <> 1
