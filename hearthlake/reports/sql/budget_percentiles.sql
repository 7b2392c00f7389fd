SELECT country, listingtype, category, n AS n_searches,
       prices[(n * 25 + 99) // 100] AS p25, prices[(n * 50 + 99) // 100] AS p50,
       prices[(n * 75 + 99) // 100] AS p75, prices[(n * 90 + 99) // 100] AS p90
FROM (SELECT country, listingtype, category, count(*) AS n, list(pricehigh ORDER BY pricehigh) AS prices
      FROM country_searches
      WHERE listingtype IN ('sale', 'rent') AND pricehigh > 0
      GROUP BY ALL)
