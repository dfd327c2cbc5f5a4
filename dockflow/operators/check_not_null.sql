-- Bronze station rows whose station_id is null.
SELECT * FROM station_polls WHERE station_id IS NULL
