SELECT searched.*, country
FROM (SELECT * EXCLUDE (areaids, searched_at, search), unnest(if(len(areaids) > 0, areaids, [NULL])) AS areaid
      FROM filled_searches) AS searched
LEFT JOIN rooted_places ON areaid = geographyid
