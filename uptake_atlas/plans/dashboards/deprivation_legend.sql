-- uses: lsoa_profile, authority_profile
WITH bands AS (
    SELECT level, top, unnest(generate_series(1, top))::INTEGER AS band
    FROM (VALUES ('lsoa', 10), ('la', 5)) t (level, top)
), members AS (
    SELECT 'lsoa' AS level, imd_decile AS band, lsoa_code AS code FROM lsoa_profile
    UNION ALL SELECT 'la', income_quintile, la_code FROM authority_profile
)
SELECT level, band,
       band || CASE band WHEN 1 THEN ' - Most Deprived' WHEN top THEN ' - Least Deprived' ELSE '' END AS label,
       count(code) AS row_count, count(DISTINCT code) AS areas
FROM bands LEFT JOIN members USING (level, band)
GROUP BY ALL
