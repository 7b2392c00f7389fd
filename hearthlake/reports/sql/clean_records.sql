SELECT * EXCLUDE (searched_at, search) REPLACE (to_json(areaids)::varchar AS areaids)
FROM clean_searches
