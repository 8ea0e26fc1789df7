-- Tracts added, removed, reshaped or kept between the 2020 and 2022 boundary vintages, by padded key.
WITH o AS (SELECT DISTINCT CASE WHEN length(GEOID) >= 11 THEN GEOID ELSE lpad(GEOID, 11, '0') END AS GEOID, ALAND, geometry FROM tract_shapes WHERE vintage = 2020),
     n AS (SELECT DISTINCT CASE WHEN length(GEOID) >= 11 THEN GEOID ELSE lpad(GEOID, 11, '0') END AS GEOID, ALAND, geometry FROM tract_shapes WHERE vintage = 2022)
SELECT coalesce(o.GEOID, n.GEOID) AS GEOID,
       CASE WHEN o.GEOID IS NULL THEN 'added' WHEN n.GEOID IS NULL THEN 'removed'
            WHEN o.geometry = n.geometry THEN 'same' ELSE 'changed' END AS status,
       o.ALAND AS aland_old, n.ALAND AS aland_new
FROM o FULL OUTER JOIN n ON o.GEOID = n.GEOID
