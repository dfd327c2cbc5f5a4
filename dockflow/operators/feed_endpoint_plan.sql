-- Grain, request path and landing prefix of every advertised English feed.
WITH scan AS (
    SELECT system_id, fetched_at, f.name AS name, f.url AS url
    FROM (
        SELECT system_id, fetched_at,
               unnest(from_json(json_extract(body, '$.data.en.feeds'), '[{"name":"VARCHAR","url":"VARCHAR"}]')) AS f
        FROM feed_manifests WHERE json_valid(body)
    )
),
timed AS (SELECT *, date_trunc('minute', fetched_at AT TIME ZONE 'UTC') AS t, name IN ('station_status', 'system_alerts') AS dyn FROM scan)
SELECT system_id, fetched_at, name,
       CASE WHEN dyn THEN 'hour' ELSE 'day' END AS grain,
       regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS endpoint,
       CASE WHEN dyn
            THEN 'raw-data/gbfs-data/dynamic/' || name || strftime(t, '/year=%Y/month=%m/day=%d/hour=%H/') || name || strftime(t, '_%Y%m%d_%H%M%S_')
            ELSE 'raw-data/gbfs-data/static/' || name || strftime(t, '/year=%Y/month=%m/day=%d/') || name || strftime(t, '_%Y%m%d_%H%M%S_')
       END AS object_prefix
FROM timed
