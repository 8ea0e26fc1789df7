-- Morning and evening peak arrivals per stop, routes and service days pooled.
WITH p AS (
  SELECT feed, trip_id, stop_sequence, stop_id,
         trim(arrival_time, E' \t\n\r\f\x0b') AS a, trim(departure_time, E' \t\n\r\f\x0b') AS d
  FROM gtfs_stop_times
),
typed AS (
  SELECT DISTINCT feed, trip_id, stop_sequence, stop_id,
         TRY_CAST(split_part(a, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(a, ':', 2) AS BIGINT) * 60 + TRY_CAST(split_part(a, ':', 3) AS BIGINT) AS s
  FROM p
  WHERE (a IS NULL OR regexp_full_match(a, '[0-9]+:[0-9]+:[0-9]+'))
    AND (d IS NULL OR regexp_full_match(d, '[0-9]+:[0-9]+:[0-9]+'))
),
peak AS (
  SELECT t.* FROM typed t JOIN gtfs_trips r ON t.feed = r.feed AND t.trip_id = r.trip_id
  WHERE t.s BETWEEN 21600 AND 32400 OR t.s BETWEEN 57600 AND 68400
)
SELECT feed, stop_id, count(*) FILTER (WHERE s BETWEEN 21600 AND 32400) AS am,
       count(*) FILTER (WHERE s BETWEEN 57600 AND 68400) AS pm, count(*) AS total
FROM peak GROUP BY feed, stop_id
