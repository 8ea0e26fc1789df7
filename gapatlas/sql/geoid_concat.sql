-- Tract key of each census row: state, county and tract codes joined as exact text.
WITH ok AS (
  SELECT fetch_id, json_transform(body, '[["VARCHAR"]]') AS doc
  FROM census_payloads
  WHERE status = 200 AND trim(body, E' \t\n\r\f\x0b') <> '' AND NOT starts_with(trim(body, E' \t\n\r\f\x0b'), '<')
),
r AS (
  SELECT fetch_id, doc[1] AS header, unnest(doc[2:]) AS row, generate_subscripts(doc[2:], 1) AS row_number
  FROM ok
),
rows AS (
  SELECT fetch_id, CAST(row_number AS INTEGER) AS row_number,
         row[list_position(header, 'B25044_001E')] AS t,
         row[list_position(header, 'B25044_003E')] AS o,
         row[list_position(header, 'B25044_010E')] AS n,
         row[list_position(header, 'state')] AS state,
         row[list_position(header, 'county')] AS county,
         row[list_position(header, 'tract')] AS tract
  FROM r
)
SELECT fetch_id, row_number, state || county || tract AS GEOID FROM rows
