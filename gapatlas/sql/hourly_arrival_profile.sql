-- Arrivals, stops and trips per service hour and feed; hours past 23 stay.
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
)
SELECT feed, CAST(floor(arrival_sec / 3600) AS INTEGER) AS hour, count(*) AS arrivals,
       count(DISTINCT stop_id) AS stops, count(DISTINCT trip_id) AS trips
FROM typed WHERE arrival_sec IS NOT NULL
GROUP BY feed, CAST(floor(arrival_sec / 3600) AS INTEGER)
