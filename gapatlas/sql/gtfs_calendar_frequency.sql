-- Stops whose best peak headway among the trips running on a date is at most 15 minutes, for each date.
WITH service AS (
  SELECT DISTINCT feed, service_id, [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS runs,
         TRY_CAST(start_date[1:4] || '-' || start_date[5:6] || '-' || start_date[7:8] AS DATE) AS first_day,
         TRY_CAST(end_date[1:4] || '-' || end_date[5:6] || '-' || end_date[7:8] AS DATE) AS last_day
  FROM gtfs_calendar
  WHERE regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
),
running AS (
  SELECT DISTINCT feed, service_id, service_date
  FROM (SELECT feed, service_id, runs, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS service_date FROM service)
  WHERE runs[isodow(service_date)] = '1'
),
p AS (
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
  SELECT t.feed, s.service_date, t.stop_id, r.route_id, t.arrival_sec
  FROM typed t JOIN gtfs_trips r ON t.feed = r.feed AND t.trip_id = r.trip_id
  JOIN running s ON r.feed = s.feed AND r.service_id = s.service_id
  WHERE (t.arrival_sec BETWEEN 21600 AND 32400 OR t.arrival_sec BETWEEN 57600 AND 68400) AND r.route_id IS NOT NULL
),
gaps AS (
  SELECT feed, service_date, stop_id, arrival_sec - lag(arrival_sec) OVER (PARTITION BY feed, service_date, stop_id, route_id ORDER BY arrival_sec) AS g
  FROM peak
),
stop_min AS (
  SELECT feed, service_date, stop_id, min(g) AS min_headway_sec, round_even(min(g) / 60.0 * 10, 0) / 10 AS min_headway_min
  FROM gaps GROUP BY feed, service_date, stop_id
)
SELECT feed, service_date, stop_id, min_headway_sec, min_headway_min
FROM stop_min SEMI JOIN gtfs_stops USING (feed, stop_id)
WHERE min_headway_min <= 15
