SELECT country, search_day, n_searches, median(n_searches) OVER days_before AS baseline
FROM daily_series
WINDOW days_before AS (PARTITION BY country ORDER BY search_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER days_before = 28 AND n_searches >= 10 AND n_searches > 2 * baseline
