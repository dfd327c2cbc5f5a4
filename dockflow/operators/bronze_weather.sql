-- Weather documents typed by the fixed schema; a folder hour with a malformed file loads nothing.
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'weather'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
good AS (
    SELECT * FROM docs d
    WHERE json_valid(body) AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE b.year = d.year AND b.month = d.month AND b.day = d.day AND b.hour = d.hour)
),
parsed AS (SELECT year, month, day, hour, from_json(body, '{"cod":"BIGINT","name":"VARCHAR","id":"BIGINT","dt":"BIGINT","base":"VARCHAR","timezone":"BIGINT","visibility":"BIGINT","clouds":{"all":"BIGINT"},"wind":{"gust":"DOUBLE","deg":"BIGINT","speed":"DOUBLE"},"sys":{"sunset":"BIGINT","id":"BIGINT","sunrise":"BIGINT","country":"VARCHAR","type":"BIGINT"},"main":{"grnd_level":"BIGINT","pressure":"BIGINT","sea_level":"BIGINT","temp":"DOUBLE","temp_max":"DOUBLE","temp_min":"DOUBLE","humidity":"BIGINT","feels_like":"DOUBLE"},"coord":{"lat":"DOUBLE","lon":"DOUBLE"},"rain":{"1h":"DOUBLE","3h":"DOUBLE"},"snow":{"1h":"DOUBLE","3h":"DOUBLE"},"weather":[{"description":"VARCHAR","icon":"VARCHAR","main":"VARCHAR","id":"BIGINT"}]}') AS w FROM good)
SELECT w.cod, w.name, w.id, w.dt, w.base, w.timezone, w.visibility, w.clouds, w.wind, w.sys, w.main, w.coord,
       w.rain, w.snow, w.weather, year, month, day, hour,
       make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS ingest_date
FROM parsed
