SELECT pairs.geographyid, ancestor_id, (len(path_ids) - list_position(path_ids, ancestor_id))::int AS distance,
       kind AS ancestor_kind
FROM (SELECT geographyid, path_ids, unnest(path_ids) AS ancestor_id FROM rooted_places) AS pairs
JOIN geography ON ancestor_id = geography.geographyid
