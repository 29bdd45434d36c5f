-- uses: postcode_points
SELECT name, postcode, CASE origin WHEN 'postcode' THEN north ELSE latitude END AS latitude,
       CASE origin WHEN 'postcode' THEN east ELSE longitude END AS longitude, origin
FROM (
    SELECT *, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'given'
                   WHEN postcode_key IS NOT NULL THEN 'postcode' ELSE 'missing' END AS origin
    FROM organisations LEFT JOIN postcode_points ON postcode_key = upper(replace(postcode, ' ', ''))
)
