WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY areaid) AS n
    FROM (SELECT DISTINCT user_id, unnest(areaids) AS areaid FROM visitor_records)
    WHERE areaid IS NOT NULL
    QUALIFY n >= 5
)
SELECT a.areaid AS area_a, b.areaid AS area_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.areaid < b.areaid
GROUP BY a.areaid, b.areaid, a.n, b.n
HAVING similarity >= 0.5
