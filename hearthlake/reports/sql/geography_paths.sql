SELECT geographyid, path_ids[1] AS root_id, (len(path_ids) - 1)::int AS depth, path, n_descendants
FROM rooted_places
JOIN (SELECT geographyid, count(*) - 1 AS n_descendants
      FROM (SELECT unnest(path_ids) AS geographyid FROM rooted_places)
      GROUP BY ALL) USING (geographyid)
