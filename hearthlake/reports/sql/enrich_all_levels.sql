SELECT date, listingtype, category, areaid, area.name AS area_name,
       rooted.municipality_id, municipality.name AS municipality, rooted.region_id, region.name AS region,
       rooted.country
FROM mentions
LEFT JOIN geography AS area ON areaid = area.geographyid
LEFT JOIN rooted_places AS rooted ON areaid = rooted.geographyid
LEFT JOIN geography AS municipality ON rooted.municipality_id = municipality.geographyid
LEFT JOIN geography AS region ON rooted.region_id = region.geographyid
