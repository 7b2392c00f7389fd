SELECT * EXCLUDE (record_id, received_at, user_id)
         REPLACE (to_json(areaids)::varchar AS areaids, to_json(brokerids)::varchar AS brokerids),
       count(*) AS n_copies
FROM search_log
GROUP BY ALL
