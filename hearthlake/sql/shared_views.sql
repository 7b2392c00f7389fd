-- Views of the portal's tables that the other statements build on.
WITH RECURSIVE
log_rows AS (
    SELECT *,
           make_timestamp(epoch_us(received_at)) AS received_utc,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND date >= '0001'
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS searched_at,
           brokerid IS NOT NULL OR coalesce(len(brokerids), 0) > 0 AS is_marked,
           json_array(date, pricelow, pricehigh, areaids, category, listingtype, livingarealow, livingareahigh,
                      newdevelopment, garage, balcony, securedoor, alarm, fireplace, elevator, garden,
                      roomslow, roomshigh, petsallowed, brokerid, brokerids)::varchar AS search
    FROM search_log
),
log_records AS (SELECT DISTINCT * FROM log_rows),
visitor_records AS (SELECT * FROM log_records WHERE user_id IS NOT NULL AND NOT is_marked),
all_searches AS (SELECT DISTINCT * EXCLUDE (record_id, received_at, received_utc, user_id) FROM log_rows),
clean_searches AS (
    SELECT * EXCLUDE (brokerid, brokerids, is_marked)
    FROM all_searches
    WHERE NOT is_marked AND NOT regexp_full_match(search, '\[(null,?)*\]')
),
filled_searches AS (
    SELECT * REPLACE (
        coalesce(pricelow, CASE listingtype WHEN 'sale' THEN 998 WHEN 'rent' THEN 9 END) AS pricelow,
        coalesce(pricehigh, CASE listingtype WHEN 'sale' THEN 99999999 WHEN 'rent' THEN 999999 END) AS pricehigh,
        coalesce(livingarealow, 3) AS livingarealow,
        coalesce(livingareahigh, 99999999) AS livingareahigh)
    FROM clean_searches
),
-- Places that reach a root, found from the roots downwards.
rooted_places AS (
    SELECT geographyid, name, kind, name AS country, [geographyid] AS path_ids, coalesce(name, '') AS path,
           CASE WHEN kind = 'municipality' THEN geographyid END AS municipality_id,
           CASE WHEN kind = 'region' THEN geographyid END AS region_id
    FROM geography
    WHERE parentid = 0
    UNION ALL
    SELECT child.geographyid, child.name, child.kind, parent.country, list_append(parent.path_ids, child.geographyid),
           parent.path || ' > ' || coalesce(child.name, ''),
           CASE WHEN child.kind = 'municipality' THEN child.geographyid ELSE parent.municipality_id END,
           CASE WHEN child.kind = 'region' THEN child.geographyid ELSE parent.region_id END
    FROM rooted_places AS parent
    JOIN geography AS child ON child.parentid = parent.geographyid AND child.parentid != 0
),
-- Places below a null or missing parent, with the place at which the link is broken.
orphaned_places AS (
    SELECT geographyid, geographyid AS top_id, parentid AS missing_id
    FROM geography
    WHERE parentid IS NULL OR (parentid != 0 AND parentid NOT IN (SELECT geographyid FROM geography))
    UNION ALL
    SELECT child.geographyid, parent.top_id, parent.missing_id
    FROM orphaned_places AS parent
    JOIN geography AS child ON child.parentid = parent.geographyid AND child.parentid != 0
),
resolved_places AS (
    SELECT geographyid, parentid, country,
           CASE WHEN path IS NOT NULL THEN 'ok' WHEN top_id IS NOT NULL THEN 'orphan' ELSE 'cycle' END AS status
    FROM geography LEFT JOIN rooted_places USING (geographyid) LEFT JOIN orphaned_places USING (geographyid)
),
mentions AS (
    SELECT searched.*, country, municipality_id
    FROM (SELECT * EXCLUDE (areaids), len(areaids) AS n_listed, unnest(areaids) AS areaid
          FROM clean_searches) AS searched
    LEFT JOIN rooted_places ON areaid = geographyid
),
country_searches AS (SELECT DISTINCT * EXCLUDE (areaid, municipality_id) FROM mentions WHERE country IS NOT NULL),
municipality_searches AS (SELECT DISTINCT * EXCLUDE (areaid) FROM mentions WHERE municipality_id IS NOT NULL),
country_days AS (
    SELECT country, searched_at::date AS search_day, count(*) AS n_searches
    FROM country_searches
    WHERE searched_at IS NOT NULL
    GROUP BY ALL
),
daily_series AS (
    SELECT country, search_day, coalesce(n_searches, 0) AS n_searches
    FROM (SELECT DISTINCT country FROM country_days)
    JOIN (SELECT unnest(generate_series(min(search_day)::timestamp, max(search_day)::timestamp, INTERVAL 1 DAY))::date
                 AS search_day
          FROM country_days) ON true
    LEFT JOIN country_days USING (country, search_day)
),
area_pairs AS (
    WITH named AS (SELECT DISTINCT search, areaid FROM mentions WHERE areaid IS NOT NULL),
         counted AS (SELECT dense_rank() OVER (ORDER BY search) AS number, areaid,
                            count(*) OVER (PARTITION BY areaid) AS n
                     FROM named)
    SELECT a.areaid AS area_a, b.areaid AS area_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted AS a JOIN counted AS b ON a.number = b.number AND a.areaid < b.areaid
    GROUP BY ALL
),
changed_geography AS (
    SELECT geographyid, parentid, name, kind, NULL::bigint AS last_change_id
    FROM geography ANTI JOIN geography_changes USING (geographyid)
    UNION ALL
    SELECT geographyid, parentid, name, kind, change_id
    FROM geography_changes
    QUALIFY row_number() OVER (PARTITION BY geographyid ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type != 'delete'
),
changed_countries AS (
    SELECT geographyid, name AS country FROM changed_geography WHERE parentid = 0
    UNION ALL
    SELECT child.geographyid, parent.country
    FROM changed_countries AS parent
    JOIN changed_geography AS child ON child.parentid = parent.geographyid AND child.parentid != 0
),
coerced_export AS (
    SELECT geographyid AS raw_geographyid, parentid AS raw_parentid, name,
           CASE WHEN regexp_full_match(geographyid, ' *[+-]?[0-9]+(\.0*)? *')
                THEN try_cast(split_part(geographyid, '.', 1) AS bigint) END AS geographyid,
           CASE WHEN regexp_full_match(parentid, ' *[+-]?[0-9]+(\.0*)? *')
                THEN try_cast(split_part(parentid, '.', 1) AS bigint) END AS parentid
    FROM geography_dump
)
