SELECT country, listingtype,
       (row_number() OVER (PARTITION BY country, listingtype ORDER BY count(DISTINCT search) DESC, areaid))::int
           AS area_rank,
       areaid, name AS area_name, count(DISTINCT search) AS n_searches
FROM mentions JOIN geography ON areaid = geographyid
WHERE country IS NOT NULL AND listingtype IN ('sale', 'rent')
GROUP BY country, listingtype, areaid, name
QUALIFY area_rank <= 10
