WITH states AS (
    SELECT geographyid, NULL::timestamp AS valid_from, true AS present, parentid, name, kind FROM geography
    UNION ALL
    SELECT geographyid, make_timestamp(epoch_us(changed_at)), change_type != 'delete', parentid, name, kind
    FROM geography_changes
    QUALIFY row_number() OVER (PARTITION BY geographyid, changed_at ORDER BY change_id DESC) = 1
)
SELECT geographyid, valid_from,
       lead(valid_from) OVER (PARTITION BY geographyid ORDER BY valid_from NULLS FIRST) AS valid_to,
       parentid, name, kind, valid_to IS NULL AS is_current
FROM states
QUALIFY present
