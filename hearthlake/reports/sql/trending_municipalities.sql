WITH monthly AS (
    SELECT country, municipality_id, date_trunc('month', searched_at)::date AS search_month, count(*) AS n_searches
    FROM municipality_searches
    WHERE searched_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT later.*, coalesce(earlier.n_searches, 0) AS n_previous
    FROM monthly AS later
    LEFT JOIN monthly AS earlier
        ON later.municipality_id = earlier.municipality_id
        AND later.search_month = earlier.search_month + INTERVAL 1 MONTH
    WHERE later.search_month > (SELECT min(search_month) FROM monthly)
)
SELECT country, search_month,
       (row_number() OVER (PARTITION BY country, search_month
                           ORDER BY n_searches - n_previous DESC, municipality_id))::int
           AS gain_rank,
       municipality_id, n_searches, n_previous
FROM compared
WHERE n_searches > n_previous
QUALIFY gain_rank <= 5
