SELECT areaid, if(areaid IS NULL, 'null_id', coalesce(status, 'unknown')) AS cause,
       count(*) AS n_mentions, count(DISTINCT search) AS n_searches
FROM mentions LEFT JOIN resolved_places ON areaid = geographyid
WHERE status IS DISTINCT FROM 'ok'
GROUP BY ALL
