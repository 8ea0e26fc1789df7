-- Boundary rows of the study county, every vintage, repeats kept.
SELECT GEOID, vintage, STATEFP, COUNTYFP FROM tract_shapes WHERE STATEFP = '06' AND COUNTYFP = '037'
