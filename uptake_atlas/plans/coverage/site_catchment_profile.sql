-- uses: site_distances
SELECT name, latitude, longitude, count(lsoa_code) AS areas, coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(population) FILTER (imd_decile BETWEEN 1 AND 3), 0)
           / nullif(sum(population) FILTER (imd_decile IS NOT NULL), 0) AS deprived_share
FROM sites LEFT JOIN (FROM site_distances WHERE km <= 3) USING (name, latitude, longitude)
GROUP BY 1, 2, 3
