-- Each station's latest report at every full hour, joined by time.
WITH reports AS (
    SELECT station_id, make_timestamp(last_reported * 1000000) AS reported_at, year || month || day || hour AS folder,
           CAST(round(num_bikes_available) AS BIGINT) AS bikes, CAST(round(num_docks_available) AS BIGINT) AS docks,
           CAST(round(num_ebikes_available) AS BIGINT) AS ebikes
    FROM station_polls WHERE station_id IS NOT NULL AND last_reported <> 0
),
first AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY station_id, reported_at
                               ORDER BY folder DESC, bikes NULLS LAST, docks NULLS LAST, ebikes NULLS LAST) = 1
),
hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-02-20 01:00', TIMESTAMP '2026-03-11 00:00', INTERVAL 1 HOUR)) AS snapshot_at
),
grid AS (SELECT * FROM hours, (SELECT DISTINCT station_id FROM first))
SELECT g.station_id, snapshot_at, reported_at, epoch(snapshot_at - reported_at)::BIGINT AS age_seconds,
       bikes AS bikes_available, ebikes AS ebikes_available, docks AS docks_available
FROM grid g ASOF JOIN first f ON g.station_id = f.station_id AND g.snapshot_at >= f.reported_at
