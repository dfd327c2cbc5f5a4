-- Alert rows of every valid landed system_alerts document.
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'system_alerts'),
good AS (SELECT * FROM docs WHERE json_valid(body)),
records AS (
    SELECT year, month, day, hour, unnest(from_json(json_extract(body, '$.data.alerts'), '[{"alert_id":"VARCHAR","type":"VARCHAR","summary":"VARCHAR","description":"VARCHAR","url":"VARCHAR","station_ids":["VARCHAR"],"last_updated":"BIGINT","times":[{"start":"BIGINT","end":"BIGINT"}]}]')) AS r
    FROM good
)
SELECT r.alert_id, r.type, r.summary, r.description, r.url, r.station_ids, r.last_updated, r.times,
       year, month, day, hour
FROM records
