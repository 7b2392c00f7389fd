WITH RECURSIVE
named AS (
    SELECT record_id, unnest(list_distinct(list_append(coalesce(brokerids, []), brokerid))) AS broker FROM log_records
),
links AS (SELECT DISTINCT a.broker AS one, b.broker AS other FROM named AS a JOIN named AS b USING (record_id)),
reached AS (
    SELECT broker, broker AS partner FROM named
    UNION
    SELECT broker, other FROM reached JOIN links ON partner = one
)
SELECT broker AS brokerid, n_records, min(partner) AS network_id, count(*) AS network_size
FROM reached JOIN (SELECT broker, count(*) AS n_records FROM named GROUP BY ALL) USING (broker)
GROUP BY ALL
