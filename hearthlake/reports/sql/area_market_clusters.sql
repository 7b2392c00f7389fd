WITH RECURSIVE
links AS (
    SELECT unnest([area_a, area_b]) AS one, unnest([area_b, area_a]) AS other
    FROM area_pairs
    WHERE n_both >= 5 AND n_both * 5 >= n_a + n_b - n_both
),
reached AS (
    SELECT areaid, areaid AS partner FROM mentions WHERE areaid IS NOT NULL
    UNION
    SELECT areaid, other FROM reached JOIN links ON partner = one
)
SELECT areaid, min(partner) AS market_id, count(*) AS market_size FROM reached GROUP BY areaid
