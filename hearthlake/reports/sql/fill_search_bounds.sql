SELECT record_id, listingtype,
       coalesce(pricelow, CASE listingtype WHEN 'sale' THEN 998 WHEN 'rent' THEN 9 END) AS pricelow,
       coalesce(pricehigh, CASE listingtype WHEN 'sale' THEN 99999999 WHEN 'rent' THEN 999999 END) AS pricehigh,
       coalesce(livingarealow, 3) AS livingarealow,
       coalesce(livingareahigh, 99999999) AS livingareahigh,
       roomslow, roomshigh
FROM search_log
