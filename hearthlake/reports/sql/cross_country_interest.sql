WITH interests AS (
    SELECT user_id, country, count(DISTINCT record_id) AS n,
           first_value(country) OVER (PARTITION BY user_id ORDER BY count(DISTINCT record_id) DESC, country)
               AS main_country
    FROM (SELECT user_id, record_id, unnest(areaids) AS geographyid FROM visitor_records)
    JOIN rooted_places USING (geographyid)
    WHERE country IS NOT NULL
    GROUP BY user_id, country
)
SELECT main_country, country AS searched_country, count(*) AS n_visitors, sum(n)::bigint AS n_records,
       count(*) / n_all AS share
FROM interests
JOIN (SELECT main_country, count(DISTINCT user_id) AS n_all FROM interests GROUP BY ALL) USING (main_country)
GROUP BY main_country, country, n_all
