WITH RECURSIVE
typed AS (SELECT *, count(*) OVER (PARTITION BY listingtype) AS n_all FROM clean_searches),
wishes AS (
    SELECT search, listingtype, n_all, amenity
    FROM typed UNPIVOT (wanted FOR amenity IN (
        newdevelopment, garage, balcony, securedoor, alarm, fireplace, elevator, garden, petsallowed))
    WHERE wanted AND listingtype IN ('sale', 'rent')
),
bundles AS (
    SELECT search, listingtype, n_all, [amenity] AS flags FROM wishes
    UNION ALL
    SELECT search, wishes.listingtype, wishes.n_all, list_append(flags, amenity)
    FROM bundles JOIN wishes USING (search)
    WHERE amenity > flags[-1]
)
SELECT listingtype, array_to_string(flags, ',') AS bundle, len(flags)::int AS n_flags, count(*) AS n_searches,
       count(*) / n_all AS support
FROM bundles
WHERE len(flags) >= 2
GROUP BY listingtype, n_all, flags
HAVING count(*) * 100 >= n_all
