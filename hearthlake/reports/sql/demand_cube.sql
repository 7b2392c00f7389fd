SELECT grouping(country, listingtype, category, search_month)::int AS rolled_up,
       country, listingtype, category, search_month, count(DISTINCT search) AS n_searches
FROM (SELECT *, date_trunc('month', searched_at)::date AS search_month FROM country_searches)
WHERE searched_at IS NOT NULL
GROUP BY CUBE (country, listingtype, category, search_month)
HAVING count(*) > 0
