-- Coordinates of stops proper as numbers; text that is not a number fails the statement.
WITH s AS (
  SELECT feed, stop_id, trim(stop_lat, E' \t\n\r\f\x0b') AS lat, trim(stop_lon, E' \t\n\r\f\x0b') AS lon
  FROM gtfs_stops WHERE location_type IS NULL OR location_type = '0'
)
SELECT feed, stop_id,
       CASE WHEN lat IS NULL THEN NULL WHEN regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lat AS DOUBLE)
            ELSE error('not a number in stop_lat: ' || lat) END AS lat,
       CASE WHEN lon IS NULL THEN NULL WHEN regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lon AS DOUBLE)
            ELSE error('not a number in stop_lon: ' || lon) END AS lon
FROM s
