-- uses: lsoa_gazetteer, small_area_links
WITH RECURSIVE members AS (
    SELECT lsoa_code, population FROM lsoa_gazetteer WHERE imd_decile BETWEEN 1 AND 3
), reached (lsoa_code, origin) AS (
    SELECT lsoa_code, lsoa_code FROM members
    UNION
    SELECT b, origin
    FROM reached r JOIN small_area_links ON a = r.lsoa_code JOIN members m ON m.lsoa_code = b WHERE origin < b
)
SELECT lsoa_code, cluster_code, count(*) OVER cluster AS cluster_areas,
       (sum(population) OVER cluster)::BIGINT AS cluster_population
FROM members JOIN (SELECT lsoa_code, min(origin) AS cluster_code FROM reached GROUP BY lsoa_code) USING (lsoa_code)
WINDOW cluster AS (PARTITION BY cluster_code)
