SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT search) FROM mentions WHERE areaid IS NOT NULL) / (n_a * n_b) AS lift
FROM area_pairs
WHERE n_both >= 3
