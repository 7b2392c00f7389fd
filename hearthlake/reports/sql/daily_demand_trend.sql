SELECT country, search_day, n_searches,
       if(row_number() OVER by_day >= 7, avg(n_searches) OVER (by_day ROWS 6 PRECEDING), NULL) AS mean_7d,
       n_searches / nullif(lag(n_searches, 7) OVER by_day, 0) AS week_ratio,
       (sum(n_searches) OVER by_day)::bigint AS n_to_date
FROM daily_series
WINDOW by_day AS (PARTITION BY country ORDER BY search_day)
