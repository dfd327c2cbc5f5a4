-- Every member and element of the valid documents, from the full tree of each.
WITH tree AS (
    SELECT feed, object_name, poll_ts, t.type, t.fullkey, t.atom
    FROM feed_documents, json_tree(CASE WHEN json_valid(body) THEN body END) t WHERE json_valid(body) AND t.fullkey <> '$'
),
named AS (
    SELECT feed, object_name, poll_ts,
           regexp_replace(regexp_replace(replace(fullkey, '"', ''), '\[\d+\]', '[]', 'g'), '^\$\.?', '') AS field_path,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' WHEN type = 'DOUBLE' THEN 'decimal'
                WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS value_type
    FROM tree
)
SELECT feed, field_path, value_type, count(*) AS n_values, count(DISTINCT object_name) AS n_documents,
       min(poll_ts) AS first_poll_ts, max(poll_ts) AS last_poll_ts
FROM named GROUP BY ALL
