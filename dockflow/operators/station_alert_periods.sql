-- Alert times merged per station and type: a period begins where no earlier one reaches.
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'system_alerts'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
alerts AS (
    SELECT a.value ->> 'alert_id' AS alert_id, a.value ->> 'type' AS type, a.value AS r
    FROM docs d, json_each(CASE WHEN json_valid(body) THEN body END, '$.data.alerts') a
    WHERE json_valid(body) AND (year, month, day, hour) NOT IN (SELECT (year, month, day, hour) FROM bad)
),
spans AS (
    SELECT DISTINCT s.value ->> '$' AS station_id, alerts.type, alert_id, (t.value ->> 'start')::BIGINT AS s,
           coalesce((t.value ->> 'end')::BIGINT, 9000000000000) AS e
    FROM alerts, json_each(r, '$.station_ids') s, json_each(r, '$.times') t
),
marked AS (
    SELECT *, s > coalesce(max(e) OVER (PARTITION BY station_id, type ORDER BY s, e, alert_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e18) AS begins
    FROM spans WHERE station_id IS NOT NULL AND s IS NOT NULL AND e >= s
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY station_id, type ORDER BY s, e, alert_id ROWS UNBOUNDED PRECEDING) AS period
    FROM marked
)
SELECT station_id, type, make_timestamp(min(s) * 1000000) AS started_at,
       CASE WHEN max(e) < 9000000000000 THEN make_timestamp(max(e) * 1000000) END AS ended_at,
       count(DISTINCT alert_id) AS n_alerts
FROM numbered GROUP BY station_id, type, period
