-- uses: assign_sites_to_areas, engagements, lsoa_gazetteer
WITH members AS (
    SELECT 'la' AS level, la_code AS area_code, name FROM assign_sites_to_areas
    UNION SELECT 'ics', ics_code, name FROM assign_sites_to_areas
), activity AS (
    SELECT level, area_code, count(DISTINCT name) AS names, count(stage_number) AS total,
           count(*) FILTER (stage_number BETWEEN 5 AND 7) AS in_use
    FROM members LEFT JOIN engagements USING (name)
    GROUP BY ALL
), residents AS (
    SELECT level, area_code, sum(population)::BIGINT AS people
    FROM (
        SELECT lsoa_code, population, layer AS level, min(area_code) AS area_code
        FROM lsoa_gazetteer JOIN covering_features USING (longitude, latitude)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT level, area_code, coalesce(names, 0) AS organisations, coalesce(total, 0) AS engagements,
       coalesce(in_use, 0) AS adopted, coalesce(people, 0) AS population,
       100000 * coalesce(total, 0) / nullif(people, 0) AS per_100k
FROM (SELECT DISTINCT layer AS level, area_code FROM boundary_features
WHERE layer IN ('la', 'ics') AND area_code IS NOT NULL)
LEFT JOIN activity USING (level, area_code)
LEFT JOIN residents USING (level, area_code)
