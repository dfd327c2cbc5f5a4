-- Feeds added or removed between consecutive readable manifest fetches of a system.
WITH readable AS (
    SELECT system_id, fetched_at, url, length(body) AS body_length,
           list_sort(list_distinct(list_transform(
               from_json(json_extract(body, '$.data.en.feeds'), '[{"name":"VARCHAR"}]'), lambda x: x.name))) AS names
    FROM feed_manifests WHERE json_valid(body)
),
ordered AS (
    SELECT system_id, fetched_at, names,
           lag(fetched_at) OVER w AS prev_fetched_at, lag(names) OVER w AS prev_names
    FROM readable WHERE names IS NOT NULL
    WINDOW w AS (PARTITION BY system_id ORDER BY fetched_at, url, body_length)
)
SELECT system_id, fetched_at, prev_fetched_at,
       list_sort(list_filter(names, lambda x: NOT list_contains(prev_names, x))) AS added,
       list_sort(list_filter(prev_names, lambda x: NOT list_contains(names, x))) AS removed
FROM ordered WHERE prev_names IS NOT NULL AND names <> prev_names
