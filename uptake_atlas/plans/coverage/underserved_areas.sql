-- uses: site_distances, adoptions
SELECT lsoa_code, g.imd_decile, g.population,
       count(DISTINCT (name, d.latitude, d.longitude)) FILTER (name IS NOT NULL) AS sites,
       count(DISTINCT project_name) AS projects, projects < 3 AS underserved
FROM lsoa_gazetteer g
LEFT JOIN (FROM site_distances WHERE km <= 1) d USING (lsoa_code)
LEFT JOIN adoptions USING (name)
WHERE g.imd_decile BETWEEN 1 AND 3
GROUP BY 1, 2, 3
