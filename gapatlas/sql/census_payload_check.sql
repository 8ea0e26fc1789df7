-- Verdict of every census payload and whether a later usable answer supersedes it.
WITH v AS (
  SELECT fetch_id, vintage, state, county, received_at,
         CASE WHEN status IS NULL OR status <> 200 THEN 'http_error'
              WHEN body IS NULL OR trim(body, E' \t\n\r\f\x0b') = '' THEN 'blank'
              WHEN starts_with(trim(body, E' \t\n\r\f\x0b'), '<') THEN 'html'
              ELSE 'ok' END AS verdict
  FROM census_payloads
)
SELECT fetch_id, vintage, state, county, verdict,
       verdict = 'ok' AND row_number() OVER (PARTITION BY vintage, state, county, verdict
                                             ORDER BY received_at DESC, fetch_id DESC) > 1 AS superseded
FROM v
