-- Station records of landed station_status documents; a folder hour with a malformed file yields nothing.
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
