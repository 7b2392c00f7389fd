SELECT geographyid, parentid, country, status FROM resolved_places
