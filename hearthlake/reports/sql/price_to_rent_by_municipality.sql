SELECT municipality_id,
       count(*) FILTER (listingtype = 'sale') AS n_sale, count(*) FILTER (listingtype = 'rent') AS n_rent,
       median(pricehigh / livingarealow) FILTER (listingtype = 'sale') AS sale_rate,
       median(pricehigh / livingarealow) FILTER (listingtype = 'rent') AS rent_rate,
       sale_rate / rent_rate AS price_to_rent
FROM municipality_searches
WHERE category = 'residential' AND pricehigh > 0 AND livingarealow > 0
GROUP BY municipality_id
HAVING n_sale >= 5 AND n_rent >= 5
