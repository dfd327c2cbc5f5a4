-- Parallel arrays of per-type counts and ids for each poll.
SELECT station_id, last_reported, year, month, day, hour,
       list_transform(vehicle_types_available, lambda x: x.count) AS vehicle_type_counts,
       list_transform(vehicle_types_available, lambda x: x.vehicle_type_id) AS vehicle_type_ids
FROM station_polls
