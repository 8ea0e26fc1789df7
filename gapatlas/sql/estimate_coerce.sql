-- Census estimate texts as doubles; only plain signed decimal numbers survive.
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
),
est AS (
  SELECT fetch_id, row_number, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS total, CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(o AS DOUBLE) END AS owner_zero, CASE WHEN regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(n AS DOUBLE) END AS renter_zero
  FROM rows
)
SELECT fetch_id, row_number, total, owner_zero, renter_zero FROM est
