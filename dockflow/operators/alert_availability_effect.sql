-- Polls inside each alert period, against the station's mean at the same hours outside all of its periods.
WITH landed AS (
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'station_status'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
good AS (
    SELECT * FROM docs d
    WHERE json_valid(body) AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE b.year = d.year AND b.month = d.month AND b.day = d.day AND b.hour = d.hour)
),
records AS (
    SELECT year, month, day, hour, unnest(from_json(json_extract(body, '$.data.stations'), '[{"station_id":"VARCHAR","last_reported":"BIGINT","num_docks_available":"DOUBLE","num_docks_disabled":"DOUBLE","num_bikes_available":"DOUBLE","num_bikes_disabled":"DOUBLE","num_ebikes_available":"DOUBLE","num_scooters_available":"DOUBLE","num_scooters_unavailable":"DOUBLE","is_installed":"VARCHAR","is_renting":"VARCHAR","is_returning":"VARCHAR","vehicle_types_available":[{"vehicle_type_id":"VARCHAR","count":"BIGINT"}]}]')) AS r
    FROM good
)
SELECT r.station_id, r.last_reported, r.num_docks_available, r.num_docks_disabled, r.num_bikes_available,
       r.num_bikes_disabled, r.num_ebikes_available, r.num_scooters_available, r.num_scooters_unavailable,
       r.is_installed, r.is_renting, r.is_returning, r.vehicle_types_available, year, month, day, hour
FROM records
),
periods AS (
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
),
polls AS (
    SELECT row_number() OVER () AS n, station_id, make_timestamp(last_reported * 1000000) AS seen,
           CAST(round(num_bikes_available) AS BIGINT) AS bikes, lower(trim(is_renting)) IN ('0', 'false') AS off
    FROM (SELECT * FROM station_polls UNION ALL SELECT * FROM landed)
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL AND last_reported <> 0
),
inside AS (
    SELECT p.*, type, started_at FROM polls p JOIN periods q
    ON p.station_id = q.station_id AND p.seen >= started_at AND (ended_at IS NULL OR p.seen <= ended_at)
),
usual AS (
    SELECT station_id, hour(seen) AS h, avg(bikes) AS usual FROM polls WHERE n NOT IN (SELECT n FROM inside) GROUP BY ALL
),
found AS (
    SELECT i.station_id, type, started_at, count(*) AS n_polls, count_if(off) AS n_not_renting,
           avg(bikes) AS avg_bikes, avg(usual) AS usual_bikes
    FROM inside i LEFT JOIN usual u ON u.station_id = i.station_id AND u.h = hour(i.seen) GROUP BY ALL
)
SELECT q.station_id, q.type, q.started_at, q.ended_at, coalesce(n_polls, 0) AS n_polls, coalesce(n_not_renting, 0) AS n_not_renting,
       avg_bikes, usual_bikes
FROM periods q LEFT JOIN found f
ON f.station_id = q.station_id AND f.type IS NOT DISTINCT FROM q.type AND f.started_at = q.started_at
