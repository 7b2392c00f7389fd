SELECT geographyid, parentid, name, kind, last_change_id FROM changed_geography
