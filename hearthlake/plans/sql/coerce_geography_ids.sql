SELECT *, CASE WHEN geographyid IS NULL THEN 'bad_id'
               WHEN parentid IS NULL AND raw_parentid IS NOT NULL THEN 'bad_parent'
               ELSE 'ok' END AS status
FROM coerced_export
