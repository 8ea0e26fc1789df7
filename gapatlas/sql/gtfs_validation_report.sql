-- Data-quality counts per feed of the stop-time table.
WITH d AS (
  SELECT feed, trip_id, stop_sequence, any_value(stop_id) AS stop_id, any_value(arrival_time) AS arrival_time
  FROM gtfs_stop_times GROUP BY feed, trip_id, stop_sequence
),
raw AS (SELECT feed, count(*) AS n FROM gtfs_stop_times GROUP BY feed),
trips AS (SELECT DISTINCT feed, trip_id FROM gtfs_trips),
stops AS (SELECT DISTINCT feed, stop_id FROM gtfs_stops),
f AS (
  SELECT d.feed,
         count(*) AS distinct_rows,
         count(*) FILTER (WHERE t.trip_id IS NULL) AS orphan_rows,
         count(*) FILTER (WHERE s.stop_id IS NULL) AS unknown_stop_rows,
         count(*) FILTER (WHERE d.arrival_time IS NULL) AS null_arrivals,
         count(*) FILTER (WHERE d.arrival_time IS NOT NULL AND NOT regexp_full_match(trim(d.arrival_time, E' \t\n\r\f\x0b'), '[0-9]+:[0-9]+:[0-9]+')) AS malformed_arrivals,
         count(*) FILTER (WHERE regexp_full_match(trim(d.arrival_time, E' \t\n\r\f\x0b'), '[0-9]+:[0-9]+:[0-9]+')
                          AND TRY_CAST(split_part(trim(d.arrival_time, E' \t\n\r\f\x0b'), ':', 1) AS BIGINT) * 3600
                            + TRY_CAST(split_part(trim(d.arrival_time, E' \t\n\r\f\x0b'), ':', 2) AS BIGINT) * 60
                            + TRY_CAST(split_part(trim(d.arrival_time, E' \t\n\r\f\x0b'), ':', 3) AS BIGINT) >= 86400) AS late_arrivals
  FROM d LEFT JOIN trips t ON d.feed = t.feed AND d.trip_id = t.trip_id
         LEFT JOIN stops s ON d.feed = s.feed AND d.stop_id = s.stop_id
  GROUP BY d.feed
),
nr AS (SELECT feed, count(*) FILTER (WHERE route_id IS NULL) AS null_route_trips FROM gtfs_trips GROUP BY feed)
SELECT f.feed, raw.n - f.distinct_rows AS repeated_rows, orphan_rows, unknown_stop_rows, null_arrivals,
       malformed_arrivals, late_arrivals, coalesce(nr.null_route_trips, 0) AS null_route_trips
FROM f JOIN raw ON f.feed = raw.feed LEFT JOIN nr ON f.feed = nr.feed
