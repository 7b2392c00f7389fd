SELECT geographyid, name, kind, count(DISTINCT search) FILTER (areaid = geographyid) AS n_direct,
       count(DISTINCT search) AS n_subtree
FROM rooted_places
LEFT JOIN (SELECT search, areaid, unnest(path_ids) AS ancestor FROM mentions JOIN rooted_places ON areaid = geographyid)
    ON ancestor = geographyid
GROUP BY ALL
