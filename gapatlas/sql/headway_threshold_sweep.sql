-- Frequent stops per feed under headway limits of 5, 10, 15, 20 and 30 minutes.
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
  SELECT t.feed, t.stop_id, r.route_id, t.arrival_sec
  FROM typed t JOIN gtfs_trips r ON t.feed = r.feed AND t.trip_id = r.trip_id
  WHERE (t.arrival_sec BETWEEN 21600 AND 32400 OR t.arrival_sec BETWEEN 57600 AND 68400) AND r.route_id IS NOT NULL
),
gaps AS (
  SELECT feed, stop_id, route_id, arrival_sec - lag(arrival_sec) OVER (PARTITION BY feed, stop_id, route_id ORDER BY arrival_sec) AS g
  FROM peak
),
stop_min AS (
  SELECT feed, stop_id, min(g) AS min_headway_sec, round_even(min(g) / 60.0 * 10, 0) / 10 AS min_headway_min
  FROM gaps GROUP BY feed, stop_id
),
limits AS (SELECT unnest([5, 10, 15, 20, 30]) AS limit_min)
SELECT f.feed, l.limit_min, count(s.stop_id) AS stops
FROM (SELECT DISTINCT feed FROM stop_min) f CROSS JOIN limits l
LEFT JOIN stop_min s ON s.feed = f.feed AND s.min_headway_min <= l.limit_min
GROUP BY f.feed, l.limit_min
