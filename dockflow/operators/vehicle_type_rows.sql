-- One row per vehicle type per poll.
SELECT station_id, last_reported, year, month, day, hour, v.vehicle_type_id AS vehicle_type_id, v.count AS count
FROM (SELECT *, unnest(vehicle_types_available) AS v FROM station_polls)
