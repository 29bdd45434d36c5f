-- uses: site_distances, adoptions
WITH reached AS (
    SELECT DISTINCT project_name, lsoa_code, population, imd_decile
    FROM site_distances JOIN adoptions USING (name) WHERE km <= 3
)
SELECT project_name, site_count AS sites, count(lsoa_code) AS areas, coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(population) FILTER (imd_decile BETWEEN 1 AND 3), 0)::BIGINT AS deprived_population
FROM (SELECT project_name, count(*) AS site_count FROM sites JOIN adoptions USING (name) GROUP BY project_name)
LEFT JOIN reached USING (project_name)
GROUP BY 1, 2
