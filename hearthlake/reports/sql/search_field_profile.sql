-- One extra row of nulls, taken off again below, makes every field appear even if the log is empty.
WITH cells AS (
    FROM (SELECT to_json(COLUMNS(* EXCLUDE (record_id, received_at, user_id)))::varchar
          FROM (FROM search_log UNION ALL BY NAME SELECT NULL AS record_id))
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
)
SELECT field, count(*) - 1 AS n_rows, count(*) - 1 - count(value) AS n_null,
       count(*) FILTER (value IN ('""', '[]')) AS n_empty, count(DISTINCT value) AS n_distinct,
       min(try_cast(value AS bigint)) AS min_value, max(try_cast(value AS bigint)) AS max_value
FROM cells
GROUP BY field
