-- Files and distinct poll minutes per dynamic feed and hour of 2026-03-11 and 2026-03-12.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-03-11 00:00:00', TIMESTAMP '2026-03-12 23:00:00', INTERVAL 1 HOUR)) AS data_hour
),
grid AS (SELECT f.feed, h.data_hour FROM (VALUES ('station_status'), ('system_alerts')) f(feed), hours h),
counts AS (
    SELECT feed, make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT), CAST(hour AS BIGINT), 0, 0) AS data_hour,
           count(*) AS n_files, count(DISTINCT poll_ts) AS n_minutes
    FROM feed_documents WHERE feed IN ('station_status', 'system_alerts') GROUP BY ALL
)
SELECT g.feed, g.data_hour, coalesce(c.n_files, 0) AS n_files, coalesce(c.n_minutes, 0) AS n_minutes,
       60 - coalesce(c.n_minutes, 0) AS n_missing, coalesce(c.n_files, 0) - coalesce(c.n_minutes, 0) AS n_repeated
FROM grid g LEFT JOIN counts c ON g.feed = c.feed AND g.data_hour = c.data_hour
