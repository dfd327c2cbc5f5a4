-- Metric current-weather request path of every configured site.
SELECT city_id, printf('/data/2.5/weather?lat=%.4f&lon=%.4f&units=metric', lat, lon) AS path FROM weather_sites
