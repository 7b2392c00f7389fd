SELECT later.record_id, later.user_id, marked_record_id, marked.brokerid
FROM (SELECT record_id, user_id, is_marked,
             last_value(if(is_marked, record_id, NULL) IGNORE NULLS)
                 OVER (PARTITION BY user_id ORDER BY received_at, record_id) AS marked_record_id
      FROM log_records
      WHERE user_id IS NOT NULL) AS later
JOIN log_records AS marked ON marked_record_id = marked.record_id
WHERE NOT later.is_marked
