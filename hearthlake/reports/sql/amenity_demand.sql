SELECT country, listingtype, amenity, count(*) FILTER (wanted) AS n_true, count(*) FILTER (NOT wanted) AS n_false,
       count(*) FILTER (wanted IS NULL) AS n_unset, count(*) FILTER (wanted) / count(*) AS share_wanted
FROM country_searches UNPIVOT INCLUDE NULLS (wanted FOR amenity IN (
    newdevelopment, garage, balcony, securedoor, alarm, fireplace, elevator, garden, petsallowed))
WHERE listingtype IN ('sale', 'rent')
GROUP BY ALL
