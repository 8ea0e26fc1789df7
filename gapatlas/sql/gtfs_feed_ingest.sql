-- Typed stop times: well-formed rows once per (feed, trip_id, stop_sequence).
WITH p AS (
  SELECT feed, trip_id, stop_sequence, stop_id,
         trim(arrival_time, E' \t\n\r\f\x0b') AS a, trim(departure_time, E' \t\n\r\f\x0b') AS d
  FROM gtfs_stop_times
),
ok AS (
  SELECT * FROM p
  WHERE (a IS NULL OR regexp_full_match(a, '[0-9]+:[0-9]+:[0-9]+'))
    AND (d IS NULL OR regexp_full_match(d, '[0-9]+:[0-9]+:[0-9]+'))
)
SELECT DISTINCT feed, trip_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, stop_id,
       TRY_CAST(split_part(a, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(a, ':', 2) AS BIGINT) * 60 + TRY_CAST(split_part(a, ':', 3) AS BIGINT) AS arrival_sec,
       TRY_CAST(split_part(d, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(d, ':', 2) AS BIGINT) * 60 + TRY_CAST(split_part(d, ':', 3) AS BIGINT) AS departure_sec
FROM ok
