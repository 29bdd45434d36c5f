-- uses: feature_centres
SELECT area_code AS lsoa_code, longitude, latitude,
       (SELECT coalesce(max(age_0_24 + age_25_49 + age_50_64 + age_65_plus), 0) FROM lsoa_age a
        WHERE a.lsoa_code = area_code) AS population,
       (SELECT min(imd_decile) FROM lsoa_deprivation d WHERE d.lsoa_code = area_code) AS imd_decile
FROM (SELECT * FROM feature_centres QUALIFY feature_id = min(feature_id) OVER (PARTITION BY area_code))
WHERE area_code IS NOT NULL
