WITH areas AS (
    SELECT record_id, path_ids, count(*) OVER (PARTITION BY record_id) AS n_areas
    FROM (SELECT DISTINCT record_id, unnest(areaids) AS geographyid FROM log_records WHERE NOT is_marked)
    JOIN rooted_places USING (geographyid)
),
enclosing AS (
    SELECT record_id, n_areas, ancestor, level, count(*) = n_areas AS covers
    FROM (SELECT record_id, n_areas, unnest(path_ids) AS ancestor, unnest(range(len(path_ids))) AS level FROM areas)
    GROUP BY record_id, n_areas, ancestor, level
)
SELECT record_id, n_areas::int AS n_areas, covering_id, covering_depth::int AS covering_depth, kind AS covering_kind
FROM (SELECT record_id, n_areas, arg_max(ancestor, level) FILTER (covers) AS covering_id,
             max(level) FILTER (covers) AS covering_depth
      FROM enclosing
      GROUP BY ALL)
LEFT JOIN geography ON covering_id = geographyid
