-- Seconds after service-day midnight of every distinct arrival text.
WITH t AS (SELECT DISTINCT arrival_time FROM gtfs_stop_times WHERE arrival_time IS NOT NULL),
p AS (SELECT arrival_time, trim(arrival_time, E' \t\n\r\f\x0b') AS s FROM t)
SELECT arrival_time,
       CASE WHEN regexp_full_match(s, '[0-9]+:[0-9]+:[0-9]+')
            THEN TRY_CAST(split_part(s, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(s, ':', 2) AS BIGINT) * 60
                 + TRY_CAST(split_part(s, ':', 3) AS BIGINT) END AS seconds,
       regexp_full_match(s, '[0-9]+:[0-9]+:[0-9]+') AS valid
FROM p
