-- Raw boundary keys with their zero-padded form.
SELECT GEOID, CASE WHEN length(GEOID) >= 11 THEN GEOID ELSE lpad(GEOID, 11, '0') END AS geoid_padded,
       (CASE WHEN length(GEOID) >= 11 THEN GEOID ELSE lpad(GEOID, 11, '0') END) <> GEOID AS was_padded
FROM (SELECT DISTINCT GEOID FROM tract_shapes)
