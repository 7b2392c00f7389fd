SELECT country, count(*) AS n_rows, count(DISTINCT search) AS n_searches, count(DISTINCT areaid) AS n_areas,
       sum(1 / n_listed) AS weighted_searches, sum(1 / n_listed) / sum(sum(1 / n_listed)) OVER () AS share
FROM mentions
GROUP BY country
