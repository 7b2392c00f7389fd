WITH prices AS (
    SELECT 'sale' AS listingtype, unnest(generate_series(50000, 1000000, 50000)) AS price
    UNION ALL
    SELECT 'rent', unnest(generate_series(200, 4000, 200))
),
grid AS (SELECT *, unnest(generate_series(25, 250, 25)) AS livingarea FROM prices)
SELECT country, listingtype, price, livingarea, count(*) AS n_searches
FROM filled_searches JOIN (SELECT search, country FROM country_searches) USING (search) JOIN grid USING (listingtype)
WHERE price BETWEEN pricelow AND pricehigh AND livingarea BETWEEN livingarealow AND livingareahigh
GROUP BY ALL
