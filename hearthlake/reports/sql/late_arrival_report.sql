WITH delays AS (
    SELECT searched_at::date AS search_day,
           date_diff('second', searched_at, date_trunc('second', received_utc)) AS delay
    FROM log_records
    WHERE searched_at IS NOT NULL
)
SELECT search_day, count(*) AS n_records, count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 3600) AS n_over_hour, count(*) FILTER (delay > 86400) AS n_over_day,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY search_day
