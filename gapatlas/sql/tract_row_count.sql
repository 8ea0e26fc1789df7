-- Data rows of the payload each request key would use.
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY vintage, state, county ORDER BY received_at DESC, fetch_id DESC) AS rk
  FROM census_payloads
  WHERE status = 200 AND trim(body, E' \t\n\r\f\x0b') <> '' AND NOT starts_with(trim(body, E' \t\n\r\f\x0b'), '<')
)
SELECT vintage, state, county, fetch_id, CAST(len(json_transform(body, '[["VARCHAR"]]')) - 1 AS BIGINT) AS rows
FROM ok WHERE rk = 1
