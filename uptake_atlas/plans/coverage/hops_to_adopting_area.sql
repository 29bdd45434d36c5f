-- uses: assign_sites_to_areas, adoptions, small_area_links
WITH RECURSIVE routes (lsoa_code, hops, nearest_code) USING KEY (lsoa_code) AS (
    SELECT DISTINCT lsoa_code, 0, lsoa_code
    FROM assign_sites_to_areas JOIN adoptions USING (name) WHERE lsoa_code IS NOT NULL
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_code)
    FROM routes JOIN small_area_links ON a = lsoa_code
    WHERE b NOT IN (SELECT lsoa_code FROM recurring.routes)
    GROUP BY b
)
SELECT lsoa_code, hops, nearest_code
FROM (SELECT DISTINCT area_code AS lsoa_code FROM boundary_features WHERE layer = 'lsoa' AND area_code IS NOT NULL)
LEFT JOIN routes USING (lsoa_code)
