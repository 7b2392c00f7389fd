WITH RECURSIVE
reached AS (
    SELECT geographyid, parentid AS above FROM resolved_places WHERE status = 'cycle'
    UNION
    SELECT reached.geographyid, parentid FROM reached JOIN geography ON above = geography.geographyid
),
on_loops AS (SELECT above FROM reached WHERE geographyid = above),
traced AS (
    SELECT 'cycle' AS defect, min(above) AS defect_id, bool_or(geographyid = above) AS is_direct
    FROM reached SEMI JOIN on_loops USING (above)
    GROUP BY geographyid
    UNION ALL
    SELECT if(missing_id IS NULL, 'null_parent', 'missing_parent'), coalesce(missing_id, top_id), geographyid = top_id
    FROM orphaned_places
)
SELECT defect, defect_id, count(*) FILTER (is_direct) AS n_direct, count(*) AS n_affected FROM traced GROUP BY ALL
