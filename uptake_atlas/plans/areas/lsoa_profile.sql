SELECT lsoa_code, lsoa_name, bame_pct, age_0_24 + age_25_49 + age_50_64 + age_65_plus AS population,
       round_even(100 * (age_65_plus / nullif(population, 0)) * 10, 0) / 10 AS over_65_pct, imd_decile
FROM (SELECT area_code AS lsoa_code FROM boundary_features WHERE layer = 'lsoa')
JOIN lsoa_ethnicity USING (lsoa_code)
JOIN lsoa_age USING (lsoa_code)
JOIN lsoa_deprivation USING (lsoa_code)
