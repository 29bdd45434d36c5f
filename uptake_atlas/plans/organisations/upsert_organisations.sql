-- uses: geocode_by_postcode
SELECT *
FROM (
    SELECT * REPLACE (replace(name, 'STP: ', 'ICS: ') AS name) FROM geocode_by_postcode
    UNION ALL
    SELECT replace(name, 'STP: ', 'ICS: '), NULL, NULL, NULL, 'new' FROM portfolio_exports
)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY name
    ORDER BY list_position(['given', 'postcode', 'missing', 'new'], origin),
             latitude NULLS LAST, longitude NULLS LAST, postcode NULLS LAST
) = 1
