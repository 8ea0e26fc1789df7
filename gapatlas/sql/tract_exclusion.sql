-- Padded 2022 tract keys without the two offshore island tracts.
SELECT DISTINCT CASE WHEN length(GEOID) >= 11 THEN GEOID ELSE lpad(GEOID, 11, '0') END AS GEOID, COUNTYFP
FROM tract_shapes
WHERE vintage = 2022 AND CASE WHEN length(GEOID) >= 11 THEN GEOID ELSE lpad(GEOID, 11, '0') END NOT IN ('06037599000', '06037599100')
