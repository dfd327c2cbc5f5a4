-- Advertised English feeds of every readable manifest.
SELECT system_id, fetched_at, f.name AS name, f.url AS url
FROM (
    SELECT system_id, fetched_at,
           unnest(from_json(json_extract(body, '$.data.en.feeds'), '[{"name":"VARCHAR","url":"VARCHAR"}]')) AS f
    FROM feed_manifests WHERE json_valid(body)
)
