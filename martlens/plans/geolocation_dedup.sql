-- One point per zip prefix: mean coordinates, greatest city and state.
SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng,
       MAX(geolocation_city) AS city, MAX(geolocation_state) AS state
FROM geolocation GROUP BY geolocation_zip_code_prefix
