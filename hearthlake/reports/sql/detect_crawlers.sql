SELECT user_id, count(*) AS n_records, count(DISTINCT received_utc::date) AS n_days, max(n_in_hour) AS peak_hour
FROM (SELECT user_id, received_utc,
             count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(received_utc)
                            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n_in_hour
      FROM visitor_records)
GROUP BY user_id
HAVING n_days >= 60 OR peak_hour >= 20
