SELECT record_id, rule
FROM (SELECT record_id,
             searched_at IS NULL AS bad_date,
             pricelow > pricehigh AS price_inverted,
             livingarealow > livingareahigh AS livingarea_inverted,
             roomslow > roomshigh AS rooms_inverted,
             list_min([pricelow, pricehigh, livingarealow, livingareahigh, roomslow, roomshigh]) < 0 AS negative_bound,
             coalesce(listingtype, '') NOT IN ('sale', 'rent') AS unknown_listingtype,
             coalesce(list_count(areaids), 0) = 0 AS no_area
      FROM log_records)
UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (record_id))))
WHERE is_broken
