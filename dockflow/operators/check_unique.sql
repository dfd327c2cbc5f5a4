-- Observation times seen in more than one silver weather row.
SELECT dt, count(*) AS n FROM weather_readings WHERE dt IS NOT NULL GROUP BY dt HAVING count(*) > 1
