WITH roles AS (
    SELECT received_utc::date AS received_day,
           CASE WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'redelivered'
                WHEN record_id = first_value(record_id) OVER same_search THEN 'first'
                WHEN user_id = first_value(user_id) OVER same_search THEN 'reloaded'
                ELSE 'collapsed' END AS role
    FROM log_rows
    WINDOW same_search AS (PARTITION BY search ORDER BY received_at, record_id)
)
SELECT received_day, count(*) AS n_rows,
       count(*) FILTER (role = 'first') AS n_first, count(*) FILTER (role = 'redelivered') AS n_redelivered,
       count(*) FILTER (role = 'reloaded') AS n_reloaded, count(*) FILTER (role = 'collapsed') AS n_collapsed
FROM roles
GROUP BY ALL
