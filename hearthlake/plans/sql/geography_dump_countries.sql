WITH RECURSIVE
nodes AS (
    SELECT geographyid, count(*) > 1 AS in_conflict,
           if(count(*) > 1, NULL, min(parentid)) AS parentid, min(name) AS name
    FROM (SELECT DISTINCT geographyid, parentid, name FROM coerced_export WHERE geographyid IS NOT NULL)
    GROUP BY geographyid
),
ended AS (
    SELECT geographyid, if(parentid = 0, name, NULL) AS country,
           CASE WHEN in_conflict THEN 'duplicate' WHEN parentid = 0 THEN 'ok' ELSE 'orphan' END AS status
    FROM nodes
    WHERE parentid IS NULL OR parentid = 0 OR parentid NOT IN (SELECT geographyid FROM nodes)
    UNION ALL
    SELECT nodes.geographyid, country, status FROM ended JOIN nodes ON parentid = ended.geographyid AND parentid != 0
)
SELECT geographyid, parentid, country, coalesce(status, 'cycle') AS status
FROM nodes LEFT JOIN ended USING (geographyid)
