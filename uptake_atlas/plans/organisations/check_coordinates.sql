-- uses: postcode_points
WITH measured AS (
    SELECT *,
           12742 * asin(sqrt(least(1, sin(radians(north - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(north)) * sin(radians(east - longitude) / 2) ** 2).abs())) AS km,
           12742 * asin(sqrt(least(1, sin(radians(north - longitude) / 2) ** 2
               + cos(radians(longitude)) * cos(radians(north))
                   * sin(radians(east - latitude) / 2) ** 2).abs())) AS swapped_km
    FROM (SELECT DISTINCT * FROM organisations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
    LEFT JOIN postcode_points ON postcode_key = upper(replace(postcode, ' ', ''))
)
SELECT name, postcode, latitude, longitude,
       CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN postcode_key IS NULL OR km <= 1 THEN NULL
            WHEN swapped_km <= 1 THEN 'swapped'
            ELSE 'far' END AS problem
FROM measured
WHERE problem IS NOT NULL
