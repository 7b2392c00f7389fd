WITH steps AS (
    SELECT record_id, lag(record_id) OVER in_order AS earlier_id
    FROM visitor_records
    WHERE searched_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY searched_at, record_id)
    QUALIFY date_diff('second', lag(searched_at) OVER in_order, searched_at) <= 1800
),
cells AS (
    FROM (SELECT DISTINCT record_id,
                 to_json(COLUMNS(* EXCLUDE (record_id, received_at, user_id, date, brokerid, brokerids)))::varchar
          FROM search_log)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (record_id))))
)
SELECT later.field,
       CASE WHEN earlier.value IS NULL THEN 'set'
            WHEN later.value IS NULL THEN 'cleared'
            WHEN try_cast(later.value AS bigint) > try_cast(earlier.value AS bigint) THEN 'raised'
            WHEN try_cast(later.value AS bigint) < try_cast(earlier.value AS bigint) THEN 'lowered'
            ELSE 'changed' END AS refinement,
       count(*) AS n_steps, count(*) / (SELECT count(*) FROM steps) AS share
FROM steps
JOIN cells AS later USING (record_id)
JOIN cells AS earlier ON earlier_id = earlier.record_id AND later.field = earlier.field
WHERE later.value IS DISTINCT FROM earlier.value
GROUP BY 1, 2
