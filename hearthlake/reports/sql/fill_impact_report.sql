WITH bounds AS (
    SELECT clean.listingtype,
           unnest(['pricelow', 'pricehigh', 'livingarealow', 'livingareahigh']) AS field,
           unnest([clean.pricelow, clean.pricehigh, clean.livingarealow, clean.livingareahigh]) AS stated,
           unnest([filled.pricelow, filled.pricehigh, filled.livingarealow, filled.livingareahigh]) AS used
    FROM clean_searches AS clean JOIN filled_searches AS filled USING (search)
)
SELECT listingtype, field, count(stated) AS n_stated, count(used) - count(stated) AS n_filled,
       count(*) - count(used) AS n_left_null, avg(stated) AS mean_stated, avg(used) AS mean_after
FROM bounds
GROUP BY ALL
