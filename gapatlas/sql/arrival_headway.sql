-- Time since the previous peak arrival of the same route at the same stop; equal times after the first give 0.
WITH p AS (
  SELECT feed, trip_id, stop_sequence, stop_id,
         trim(arrival_time, E' \t\n\r\f\x0b') AS a, trim(departure_time, E' \t\n\r\f\x0b') AS d
  FROM gtfs_stop_times
),
typed AS (
  SELECT DISTINCT feed, trip_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, stop_id,
         TRY_CAST(split_part(a, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(a, ':', 2) AS BIGINT) * 60 + TRY_CAST(split_part(a, ':', 3) AS BIGINT) AS arrival_sec
  FROM p
  WHERE (a IS NULL OR regexp_full_match(a, '[0-9]+:[0-9]+:[0-9]+'))
    AND (d IS NULL OR regexp_full_match(d, '[0-9]+:[0-9]+:[0-9]+'))
),
peak AS (
  SELECT t.feed, t.trip_id, t.stop_sequence, t.stop_id, r.route_id, t.arrival_sec
  FROM typed t JOIN gtfs_trips r ON t.feed = r.feed AND t.trip_id = r.trip_id
  WHERE t.arrival_sec BETWEEN 21600 AND 32400 OR t.arrival_sec BETWEEN 57600 AND 68400
),
hw AS (
  SELECT feed, trip_id, stop_sequence, stop_id, route_id, arrival_sec,
         CASE WHEN route_id IS NOT NULL THEN arrival_sec - lag(arrival_sec) OVER (
           PARTITION BY feed, stop_id, route_id ORDER BY arrival_sec, trip_id, stop_sequence) END AS headway_sec
  FROM peak
)
SELECT feed, trip_id, stop_sequence, stop_id, route_id, arrival_sec, headway_sec FROM hw
