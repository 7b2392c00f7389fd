SELECT coalesce(earlier.geographyid, later.geographyid) AS geographyid,
       CASE WHEN earlier.geographyid IS NULL THEN 'added'
            WHEN later.geographyid IS NULL THEN 'removed'
            WHEN earlier.parentid IS DISTINCT FROM later.parentid THEN 'moved'
            WHEN earlier.name IS DISTINCT FROM later.name THEN 'renamed'
            WHEN earlier.kind IS DISTINCT FROM later.kind THEN 'reclassified'
            WHEN earlier.country IS DISTINCT FROM later.country THEN 'inherited' END AS effect,
       earlier.country AS old_country, later.country AS new_country
FROM (FROM geography LEFT JOIN (SELECT geographyid, country FROM rooted_places) USING (geographyid)) AS earlier
FULL JOIN (FROM changed_geography LEFT JOIN changed_countries USING (geographyid)) AS later
    ON earlier.geographyid = later.geographyid
WHERE effect IS NOT NULL
