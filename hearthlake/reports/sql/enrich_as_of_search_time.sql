-- Walks up from every searched area separately, in the tree of that moment.
WITH RECURSIVE
states AS (
    SELECT geographyid, TIMESTAMP '0001-01-01' AS since, true AS present, parentid, name FROM geography
    UNION ALL
    SELECT geographyid, make_timestamp(epoch_us(changed_at)), change_type != 'delete', parentid, name
    FROM geography_changes
    QUALIFY row_number() OVER (PARTITION BY geographyid, changed_at ORDER BY change_id DESC) = 1
),
versions AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY geographyid ORDER BY since) AS until
    FROM states
    QUALIFY present
),
dated AS (SELECT date, listingtype, areaid, searched_at FROM mentions WHERE searched_at IS NOT NULL),
walks AS (
    SELECT areaid, searched_at, name AS area_name, parentid, name
    FROM dated JOIN versions ON areaid = geographyid AND since <= searched_at AND searched_at < until
    UNION
    SELECT areaid, searched_at, area_name, versions.parentid, versions.name
    FROM walks JOIN versions ON walks.parentid = geographyid AND since <= searched_at AND searched_at < until
    WHERE walks.parentid != 0
)
SELECT date, listingtype, areaid, area_name, country
FROM dated
LEFT JOIN (SELECT areaid, searched_at, area_name, max(name) FILTER (parentid = 0) AS country FROM walks GROUP BY ALL)
    USING (areaid, searched_at)
