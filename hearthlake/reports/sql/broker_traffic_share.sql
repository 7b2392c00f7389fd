SELECT country, listingtype, count(*) AS n_searches, count(brokerid) AS n_broker,
       count(*) FILTER (is_marked AND brokerid IS NULL) AS n_group, count(*) FILTER (NOT is_marked) AS n_private,
       count(*) FILTER (is_marked) / count(*) AS broker_share
FROM (SELECT DISTINCT search, country, listingtype, brokerid, is_marked
      FROM (SELECT *, unnest(areaids) AS areaid FROM all_searches) LEFT JOIN rooted_places ON areaid = geographyid)
GROUP BY ALL
