SELECT * EXCLUDE (received_utc, searched_at, is_marked, search)
         REPLACE (received_utc AS received_at,
                  to_json(areaids)::varchar AS areaids,
                  to_json(brokerids)::varchar AS brokerids)
FROM log_rows SEMI JOIN clean_searches USING (search)
