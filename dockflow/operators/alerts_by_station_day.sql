-- Distinct alerts naming each station per folder day.
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'system_alerts'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
good AS (
    SELECT * FROM docs d
    WHERE json_valid(body) AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE b.year = d.year AND b.month = d.month AND b.day = d.day AND b.hour = d.hour)
),
alerts AS (
    SELECT year, month, day,
           unnest(from_json(json_extract(body, '$.data.alerts'), '[{"alert_id":"VARCHAR","station_ids":["VARCHAR"]}]')) AS a
    FROM good
),
named AS (SELECT year, month, day, a.alert_id AS alert_id, unnest(list_distinct(a.station_ids)) AS station_id FROM alerts)
SELECT station_id, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS data_date,
       count(DISTINCT alert_id) AS n_alerts, count(*) AS n_records
FROM named WHERE station_id IS NOT NULL GROUP BY ALL
