-- Vehicle access per tract from the latest usable payload of each 2022 request.
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY vintage, state, county ORDER BY received_at DESC, fetch_id DESC) AS rk
  FROM census_payloads
  WHERE vintage = 2022 AND status = 200 AND trim(body, E' \t\n\r\f\x0b') <> ''
    AND NOT starts_with(trim(body, E' \t\n\r\f\x0b'), '<')
),
doc AS (SELECT json_transform(body, '[["VARCHAR"]]') AS d FROM ok WHERE rk = 1),
r AS (SELECT d[1] AS h, unnest(d[2:]) AS row FROM doc),
t AS (
  SELECT row[list_position(h, 'state')] || row[list_position(h, 'county')] || row[list_position(h, 'tract')] AS GEOID,
         row[list_position(h, 'NAME')] AS NAME,
         CASE WHEN regexp_full_match(row[list_position(h, 'B25044_001E')], '[+-]?[0-9]+') THEN TRY_CAST(row[list_position(h, 'B25044_001E')] AS BIGINT) END AS total_households,
         coalesce(CASE WHEN regexp_full_match(row[list_position(h, 'B25044_003E')], '[+-]?[0-9]+') THEN TRY_CAST(row[list_position(h, 'B25044_003E')] AS BIGINT) END, 0)
       + coalesce(CASE WHEN regexp_full_match(row[list_position(h, 'B25044_010E')], '[+-]?[0-9]+') THEN TRY_CAST(row[list_position(h, 'B25044_010E')] AS BIGINT) END, 0) AS zero_veh_households
  FROM r
)
SELECT GEOID, NAME, total_households, zero_veh_households,
       CASE WHEN total_households <> 0 THEN round_even(CAST(zero_veh_households AS DOUBLE) / total_households * 100 * 100, 0) / 100 END AS pct_zero_veh
FROM t
